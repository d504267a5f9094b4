"""Link 64-bit fingerprints within a small Hamming distance, using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each index node covers a run of neighbours and stores their
common bits as a mask and a pattern. If two nodes' patterns differ in too many bits covered by both masks, none of their
members can match, so whole subtrees are pruned at once (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

Fingerprints within distance d agree on at least one of d + 1 bit bands. Each band has its own sort order, with the bits
rotated so that the band is the prefix, and only nodes that agree on it are compared. This limits comparisons to nearby
rows in the sort. The top-level nodes are pages, stored as rows that Spark joins; the levels below a page are built and
traversed within a task.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import Batches, rebatch_by_size, group_sorted_batches
from hireloom.sources.scratch import Scratch
from hireloom.sources.tables import repartition_for_fanout

PAGE_SIZE = 65_536

_FANOUT = 4
_NODE_PAIR_BATCH_SIZE = 16_384
_PAGES_SCHEMA = (
    "band long, lead long, first_code long, mask long, pattern long, codes binary"
)


class Level(NamedTuple):
    """One index level, storing for each node the mask and values of the bits shared by all its fingerprints."""

    mask: np.ndarray
    pattern: np.ndarray

    def parents(self, fanout: int) -> "Level":
        """Build the parent level, where each node keeps the bits common to ``fanout`` adjacent children."""
        starts = np.arange(0, len(self.mask), fanout)
        ones = np.bitwise_and.reduceat(self.pattern, starts)
        zeros = np.bitwise_and.reduceat(self.mask & ~self.pattern, starts)
        return Level(ones | zeros, ones)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of ``fingerprint`` pairs within ``max_distance``.

    A task holds two pages at a time and emits fewer edges than they have fingerprints, no matter how many pairs match.
    The result is only valid while ``scratch`` is open.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    band_bits = 64 // (max_distance + 1)
    ordered = _sort_by_gray_rank(
        fingerprints.select("fingerprint").distinct(), max_distance + 1, band_bits
    )
    pages = scratch.keep(
        ordered.mapInArrow(
            partial(_split_into_pages, band_bits, page_size), _PAGES_SCHEMA
        )
    )

    nodes = pages.drop("codes")
    min_distance = F.expr(
        "bit_count((one.pattern ^ other.pattern) & one.mask & other.mask)"
    )
    candidate_pairs = (
        nodes.alias("one")
        .join(nodes.alias("other"), ["band", "lead"])
        .filter(
            (F.col("one.first_code") < F.col("other.first_code"))
            & (min_distance <= max_distance)
        )
        .select("band", "one.first_code", F.col("other.first_code").alias("other_code"))
    )
    page_codes = pages.select("band", "first_code", "codes")
    cross_page_pairs = (
        candidate_pairs.join(page_codes, ["band", "first_code"])
        .join(
            page_codes.toDF("band", "other_code", "other_codes"), ["band", "other_code"]
        )
        .select("band", "codes", "other_codes")
    )
    page_pairs = repartition_for_fanout(
        cross_page_pairs, "codes", "other_codes"
    ).unionByName(pages.select("band", "codes"), True)
    return page_pairs.mapInArrow(
        partial(_build_page_edges, band_bits, max_distance), "a long, b long"
    )


def _sort_by_gray_rank(
    fingerprints: DataFrame, num_bands: int, band_bits: int
) -> DataFrame:
    """Emit each fingerprint once per ``band`` as a ``code`` rotated to start with that band, sorted by Gray rank."""
    rotation = f"band * {band_bits}"
    code = F.expr(
        f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, 64 - {rotation})"
    )
    ranked = fingerprints.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    )
    ranked = ranked.withColumns({"code": code, "rank": code})
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return ranked.orderBy("band", F.col("rank").bitwiseXOR(-(2**63))).select(
        "band", "code"
    )


def _build_leaf_level(codes: np.ndarray) -> Level:
    return Level(~np.zeros_like(codes), codes)


def _split_into_pages(band_bits: int, page_size: int, batches: Batches) -> Batches:
    """Split sorted codes into pages. A band prefix that may span pages gets its own page, keyed by ``lead``."""
    for band, band_batches in group_sorted_batches(batches, "band"):
        for chunk in rebatch_by_size(
            band_batches, page_size, lambda batch: np.ones(len(batch), int)
        ):
            codes = chunk["code"].to_numpy()
            prefixes = codes >> (64 - band_bits)
            boundaries = np.unique(prefixes[[0, -1]]).tolist()
            for prefix, page in [
                *((boundary, codes[prefixes == boundary]) for boundary in boundaries),
                (None, codes[~np.isin(prefixes, boundaries)]),
            ]:
                if len(page):
                    root = _build_leaf_level(page).parents(len(page))
                    node = {
                        "band": [band],
                        "lead": pa.array([prefix], pa.int64()),
                        "first_code": page[:1],
                    }
                    yield pa.record_batch(
                        node | root._asdict() | {"codes": [page.tobytes()]}
                    )


def _build_page_edges(band_bits: int, max_distance: int, batches: Batches) -> Batches:
    """For each page or pair of pages, link every fingerprint to the root of its connected component."""
    band_mask = np.uint64(2**64 - 2 ** (64 - band_bits))
    for batch in batches:
        for band, *page_buffers in zip(*batch.columns, strict=True):
            pages = [
                np.frombuffer(page.as_py(), np.uint64)
                for page in page_buffers
                if page.is_valid
            ]
            codes = np.concatenate(pages)
            roots = np.arange(len(codes))
            for left, right in _find_close_pairs(
                pages[0], pages[-1], band_mask, max_distance
            ):
                _union_components(roots, left, right + len(codes) - len(pages[-1]))
            rotation = band.as_py() * band_bits
            fingerprints = (codes >> rotation | codes << -rotation % 64).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(codes)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, band_mask: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of matching code pairs by traversing both pages' indexes together, depth first."""
    levels = [(_build_leaf_level(left), _build_leaf_level(right))]
    while any(len(level.mask) > 1 for level in levels[-1]):
        levels.append(tuple(level.parents(_FANOUT) for level in levels[-1]))
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)

    stack = [(len(levels) - 1, np.array([0]), np.array([0]))]
    while stack:
        height, i, j = stack.pop()
        left_level, right_level = levels[height]
        is_valid = (
            (i < len(left_level.mask))
            & (j < len(right_level.mask))
            & ((i <= j) | (left is not right))
        )
        i, j = i[is_valid], j[is_valid]
        # A node's mask includes its ancestors' masks, so this covers all differing bits accumulated from the root.
        diff_bits = (
            (left_level.pattern[i] ^ right_level.pattern[j])
            & left_level.mask[i]
            & right_level.mask[j]
        )
        is_close = (diff_bits & band_mask == 0) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        i, j = i[is_close], j[is_close]
        if height == 0:
            yield i, j
            continue
        for start in range(0, len(i), _NODE_PAIR_BATCH_SIZE):
            chunk = slice(start, start + _NODE_PAIR_BATCH_SIZE)
            children = (
                i[chunk, None] * _FANOUT + left_child,
                j[chunk, None] * _FANOUT + right_child,
            )
            stack.append((height - 1, *(side.ravel() for side in children)))


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair of positions in place, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
