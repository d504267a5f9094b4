"""Encode skill sets as bitmasks for fast comparison in join keys and filters."""

from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.operators.skill_sets import count_links_per_skill
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import broadcast_if_small
from hireloom.warehouse import Warehouse

_BITS_PER_WORD = 64

Mask = Column | str


@dataclass(frozen=True)
class SkillBitmaskEncoder:
    """Bitmask encoder for ``size`` stored ``skills``, each with a ``bit`` index starting at 0 for the rarest.

    A mask is a single long, or an array of ``words`` longs if the catalog does not fit in one.
    """

    skills: DataFrame
    size: int

    @classmethod
    def of(cls, warehouse: Warehouse) -> Self:
        """Build an encoder by assigning a bit index to each skill in the warehouse."""
        bit = F.row_number().over(Window.orderBy("links", "skill_id")) - 1
        skills = materialize(
            count_links_per_skill(warehouse, "links").select(
                "skill_id", "skill_name", bit.alias("bit")
            )
        )
        return cls(broadcast_if_small(skills), skills.count())

    @property
    def words(self) -> int:
        """Number of 64-bit words in a mask."""
        return self.size // _BITS_PER_WORD + 1

    def of_postings(self, links: DataFrame) -> DataFrame:
        """Return each linked posting with its skill ``bits``, sorted rarest first."""
        return (
            links.join(self.skills, "skill_id")
            .groupBy("posting_id")
            .agg(_collect_sorted_bits())
        )

    def of_profiles(self, profiles: DataFrame) -> DataFrame:
        """Return each profile with its ``city`` and the ``bits`` of its skills that exactly match a stored name."""
        profile_skills = profiles.select(
            "profile_id", "city", F.explode_outer("held_skills").alias("skill_name")
        )
        return (
            profile_skills.join(self.skills, "skill_name", "left")
            .groupBy("profile_id", "city")
            .agg(_collect_sorted_bits())
        )

    def single(self, bit: Column) -> Column:
        """Return a mask with only ``bit`` set, or the empty mask if ``bit`` is null."""
        word_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit % _BITS_PER_WORD
        )
        return self._packed(
            [
                F.when(
                    bit.between(i * _BITS_PER_WORD, (i + 1) * _BITS_PER_WORD - 1),
                    word_mask,
                ).otherwise(0)
                for i in range(self.words)
            ]
        )

    def mask(self, bits: Column | str) -> Column:
        """Build a mask from an array of distinct bit indices."""
        return F.aggregate(
            bits, self.empty(), lambda mask, bit: self.toggled(mask, self.single(bit))
        )

    def empty(self) -> Column:
        """Return a mask with no bits set."""
        return self._packed([F.lit(0).cast("long")] * self.words)

    def toggled(self, mask: Mask, skills: Mask) -> Column:
        """Return ``mask`` with the bits in ``skills`` flipped (XOR)."""
        return self._packed([a.bitwiseXOR(b) for a, b in self._paired(mask, skills)])

    def without(self, mask: Mask, skills: Mask) -> Column:
        """Return ``mask`` with the bits in ``skills`` cleared (AND NOT)."""
        return self._packed(
            [a.bitwiseAND(F.bitwise_not(b)) for a, b in self._paired(mask, skills)]
        )

    def shared(self, left: Mask, right: Mask) -> Column:
        """Count the skills present in both masks."""
        return reduce(
            add, (F.bit_count(a.bitwiseAND(b)) for a, b in self._paired(left, right))
        )

    def all_subsets(self, bits: Column | str) -> Column:
        """Return the power set of a short array of distinct bit indices, as an array of masks."""

        def extend_subsets(masks: Column, skill: Column) -> Column:
            return F.concat(
                masks, F.transform(masks, lambda mask: self.toggled(mask, skill))
            )

        return F.aggregate(
            F.transform(bits, self.single), F.array(self.empty()), extend_subsets
        )

    def with_subsets(
        self, rows: DataFrame, name: str, max_limit: int, limit: Column
    ) -> DataFrame:
        """Explode ``bits`` into one mask per subset of up to ``limit`` bits. Requires ``limit <= max_limit``."""
        size = F.size("bits")
        subsets = rows.withColumns({name: self.empty(), "_at": F.lit(-1)})
        for subset_size in range(max_limit):
            # Each step picks an index after the previous one; the index past the end adds no more skills.
            start_index = F.when(
                limit > subset_size, F.least(F.col("_at") + 1, size)
            ).otherwise(size)
            subsets = subsets.withColumn(
                "_at", F.explode(F.sequence(start_index, size))
            )
            subsets = subsets.withColumn(
                name, self.toggled(name, self.single(F.get("bits", "_at")))
            )
        return subsets.drop("_at")

    def _packed(self, words: list[Column]) -> Column:
        return words[0] if self.words == 1 else F.array(*words)

    def _paired(self, *masks: Mask) -> list[list[Column]]:
        columns = [F.col(mask) if isinstance(mask, str) else mask for mask in masks]
        return (
            [columns]
            if self.words == 1
            else [[mask[i] for mask in columns] for i in range(self.words)]
        )


def _collect_sorted_bits() -> Column:
    return F.sort_array(F.collect_set("bit")).alias("bits")
