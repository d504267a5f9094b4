"""Unicode-aware text helpers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_DIGEST_LENGTH = 64


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal from one JSON string, since ``lit`` would make several Py4J calls per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_blank(column: str) -> Column:
    """Check whether the text is null, empty or whitespace-only. The result is never null."""
    return F.coalesce(~F.col(column).rlike(r"\P{IsWhite_Space}"), F.lit(True))


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters: ``navi-mumbai`` becomes ``Navi-Mumbai``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    segments = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+"), 0
    )
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")


def fingerprint(text: Column) -> Column:
    """Return an equality key of at most 64 bytes, to avoid shuffling long strings.

    Short strings are kept as is and long ones are hashed with SHA-256. Unhashed values are always shorter than a
    digest, so the two cannot collide.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def join_with_pipes(names: Column | str) -> Column:
    """Join an array of names with ``|``. A null or empty array gives an empty string."""
    return F.concat_ws("|", names)


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def extract_ngrams(tokens: Column, max_n: int) -> Column:
    """Return the distinct space-joined n-grams of up to ``max_n`` tokens."""

    def build_ngrams_at(_: Column, index: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.lit(max_n), F.size(tokens) - index))
        return F.transform(
            lengths,
            lambda length: F.array_join(F.slice(tokens, index + 1, length), " "),
        )

    return F.array_distinct(F.flatten(F.transform(tokens, build_ngrams_at)))
