"""Format-preserving pseudonymization of PII in text, using only built-in Spark functions.

A keyed permutation maps each value that passes its format's validation to another valid value of that format.
For a given key, the mapping is deterministic across documents and runs and is collision-free. It needs no lookup
table and no shuffle. Names and street addresses are not detected.
"""

import hashlib
import logging
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.corpus import read_corpus, unpack_rows, pack_row
from hireloom.llm.feistel import let, permute

SECRET_CONFIG_KEY = "spark.hireloom.pseudonyms.secret"
# Anyone can reverse pseudonyms generated with this key; it only makes runs on sample data reproducible.
PUBLIC_DEMO_KEY = "public demonstration key"

# Maps an array of symbols and an array of their radices to the permuted symbols.
Permutation = Callable[[Column, Column], Column]

_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_END_BOUNDARY = r"(?![A-Za-z0-9])(?!\.\d)"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Dates from 1900 to 2099 are permuted within that range, which spans 17 x 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

# Spark datetime formats used to parse and format each date regex. Slash dates may be day-first or month-first.
_DATE_FORMATS_BY_PATTERN = {
    r"\d{4}-\d\d-\d\d": ["yyyy-MM-dd"],
    r"\d{4}/\d\d/\d\d": ["yyyy/MM/dd"],
    r"\d\d?\.\d\d?\.\d{4}": ["dd.MM.yyyy", "d.M.yyyy"],
    r"\d\d?/\d\d?/\d{4}": ["dd/MM/yyyy", "d/M/yyyy", "MM/dd/yyyy", "M/d/yyyy"],
    rf"\d\d? {_MONTH_PATTERN} \d{{4}}": ["d MMMM yyyy"],
    rf"{_MONTH_PATTERN} \d\d?, \d{{4}}": ["MMMM d, yyyy"],
}

# European country codes by IBAN length. For other countries, an IBAN ends at its last uppercase alphanumeric group.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}

_HEX = "[0-9A-Fa-f]"


class PiiFormat(NamedTuple):
    """A PII type, its detection regex, and its pseudonym function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str) -> Column:
    return _extract_matches(text, pattern).cast("array<long>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of the ``replacements`` array."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, repl: F.concat_ws("", segment, repl),
    )
    return F.array_join(parts, "")


def _permute_characters(
    text: Column, permutation: Permutation, letters: str = string.ascii_lowercase
) -> Column:
    """Map digits to digits and ASCII letters to ``letters``, preserving case and all other characters."""
    char_pattern = "[A-Za-z0-9]"

    def get_alphabet(char: Column) -> Column:
        return (
            F.when(char <= "9", string.digits)
            .when(char <= "Z", letters.upper())
            .otherwise(letters)
        )

    def substitute_chars(chars: Column) -> Column:
        indices = F.transform(
            chars, lambda char: F.ascii(char) - F.ascii(get_alphabet(char))
        )
        permuted = permutation(
            indices, F.transform(chars, lambda char: F.length(get_alphabet(char)))
        )
        return F.zip_with(
            chars,
            permuted,
            lambda char, index: F.char(F.ascii(get_alphabet(char)) + index),
        )

    return _replace_matches(
        text, char_pattern, let(_extract_matches(text, char_pattern), substitute_chars)
    )


def _permute_between(
    value: Column,
    prefix_re: str,
    suffix_re: str,
    permutation: Permutation,
    letters: str = string.ascii_lowercase,
) -> Column:
    """Permute the characters of ``value``, preserving the prefix and suffix matched by the two regexes."""
    prefix, body, suffix = (
        F.regexp_extract(value, f"^({prefix_re})(.*?)({suffix_re})$", group)
        for group in (1, 2, 3)
    )
    return F.concat(prefix, _permute_characters(body, permutation, letters), suffix)


def _pseudonymize_email(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    return _permute_between(value, "", r"\.[A-Za-z]+", permutation)


def _pseudonymize_phone(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the country code so it maps consistently with or without one."""
    return _permute_between(value, r"\+\d{1,3}(?=\D)|\+\d|", "", permutation)


def _luhn_remainder(number: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = F.reverse(_extract_matches(number, r"\d").cast("array<int>"))
    terms = F.transform(
        digits,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _pseudonymize_card(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    body = _permute_between(F.regexp_replace(value, r"\d$", ""), r"\d", "", permutation)
    pseudonym = let(
        body,
        lambda num: F.concat_ws(
            "", num, F.pmod(-_luhn_remainder(F.concat(num, F.lit("0"))), 10)
        ),
    )
    return F.when(_luhn_remainder(value) == 0, pseudonym)


def _build_iban_pattern() -> str:
    """Build the IBAN regex, trying country-specific lengths first so a trailing word like BIC or EUR is not matched."""
    country_patterns = [
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(country_patterns)}|{fallback_pattern}){_END_BOUNDARY}"


def _iban_remainder(iban: Column) -> Column:
    chars = _extract_matches(F.regexp_replace(iban, "^(....)(.*)$", "$2$1"), "[A-Z0-9]")
    values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )


def _pseudonymize_iban(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""
    body = _permute_between(F.overlay(value, F.lit("00"), 3), "....", "", permutation)
    pseudonym = let(
        body,
        lambda iban: F.overlay(
            iban, F.format_string("%02d", 98 - _iban_remainder(iban)), 3
        ),
    )
    return F.when(
        (_iban_remainder(value) == 1) & F.substring(value, 3, 2).between("02", "98"),
        pseudonym,
    )


def _pseudonymize_ipv4(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value, r"\d+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    permuted = permutation(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
    )
    new_octets = F.zip_with(
        permuted, lower_bounds, lambda offset, low: (offset + low).cast("string")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))


def _pseudonymize_ipv6(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IPv6 address, preserving the first group (the address type).

    Equal addresses map consistently only if they are abbreviated the same way.
    """
    n_groups = F.regexp_count(value, F.lit(f"{_HEX}+"))
    n_double_colons = F.regexp_count(value, F.lit("::"))
    is_valid = (n_double_colons == 0) & (n_groups == 8) | (n_double_colons == 1) & (
        n_groups < 8
    )
    return F.when(is_valid, _permute_between(value, "....", "", permutation, "abcdef"))


def _pseudonymize_mac_address(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a MAC address, skipping values with no hex letters because they could be timestamps."""
    return F.when(
        value.rlike("[A-Fa-f]"), _permute_characters(value, permutation, "abcdef")
    )


def _pseudonymize_ssn(value: Column, permutation: Permutation) -> Column:
    """Map a valid SSN to another valid SSN: no part is zero, and the area number is below 900 and not 666."""
    parts = _extract_numbers(value, r"\d+")
    area = parts[0]
    indices = F.array(area - 1 - (area > 666).cast("long"), parts[1] - 1, parts[2] - 1)

    def format_ssn(idx: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            idx[0] + 1 + (idx[0] >= 665).cast("long"),
            idx[1] + 1,
            idx[2] + 1,
        )

    is_valid = (F.array_min(parts) > 0) & (area < 900) & (area != 666)
    return F.when(
        is_valid, let(permutation(indices, F.lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_date(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize the parsed date rather than its text, so a date maps consistently across formats."""
    high_radix, low_radix = _DAY_RADICES
    candidate_formats = [
        F.when(value.rlike(f"^{pattern}$") & F.try_to_date(value, fmt).isNotNull(), fmt)
        for pattern, formats in _DATE_FORMATS_BY_PATTERN.items()
        for fmt in formats
    ]

    def permute_date(fmt: Column) -> Column:
        days = F.datediff(F.call_function("try_to_date", value, fmt), F.lit(_FIRST_DAY))
        permuted = permutation(
            F.array(F.floor(days / low_radix), days % low_radix), F.lit(_DAY_RADICES)
        )
        new_date = let(
            permuted,
            lambda idx: F.date_add(
                F.lit(_FIRST_DAY), (idx[0] * low_radix + idx[1]).cast("int")
            ),
        )
        return F.when(
            days.between(0, high_radix * low_radix - 1),
            F.call_function("date_format", new_date, fmt),
        )

    return let(F.coalesce(*candidate_formats), permute_date)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[A-Za-z0-9.-]{1,250}\.[A-Za-z]{2,24}(?![A-Za-z0-9])",
        _pseudonymize_email,
    ),
    PiiFormat("iban", _build_iban_pattern(), _pseudonymize_iban),
    PiiFormat(
        "card",
        rf"[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_END_BOUNDARY}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "ipv4", rf"\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_END_BOUNDARY}", _pseudonymize_ipv4
    ),
    PiiFormat(
        "ipv6",
        rf"[23Ff]{_HEX}{{3}}(?:::?{_HEX}{{1,4}}){{2,7}}{_END_BOUNDARY}(?!::?{_HEX})",
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "mac",
        rf"{_HEX}{{2}}(?<!\b{_HEX}{{2}}[:-]..)(?:[:-]{_HEX}{{2}}){{5}}{_END_BOUNDARY}(?![:-]{_HEX})",
        _pseudonymize_mac_address,
    ),
    PiiFormat("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}", _pseudonymize_ssn),
    PiiFormat(
        "date",
        rf"(?:{'|'.join(_DATE_FORMATS_BY_PATTERN)})(?:{_END_BOUNDARY}|(?=T\d))",
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14})"
        + _END_BOUNDARY,
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``: the ``kind`` and new ``value`` of each replacement, in order.

    All rows are preserved, including duplicates, and empty input gives empty output. Texts are never truncated. Texts
    that are null, empty or contain no valid PII are unchanged and have no pseudonyms. ``n_chars``, if present, is
    recomputed for modified texts. Other columns pass through, but an existing ``pseudonyms`` column is overwritten.

    Set ``inverse`` to restore the original values with the same key. Optional leading zeros are not restored, and slash
    dates are parsed day-first whenever possible. The query plan contains a digest of the key that is enough to reverse
    the pseudonyms, so treat Spark event logs as being as sensitive as the key.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    pattern = f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)})"

    def build_replacement(value: Column) -> Column:
        def apply_format(fmt: PiiFormat) -> Column:
            derived_key = F.lit(
                hashlib.sha256(f"{fmt.kind}:{key}".encode()).hexdigest()
            )
            pseudonym = fmt.pseudonym(
                value, partial(permute, key=derived_key, inverse=inverse)
            )
            return F.struct(
                F.lit(fmt.kind).alias("kind"),
                pseudonym.alias("value"),
                value.alias("original"),
            )

        return F.coalesce(
            *(
                F.when(value.rlike(f"^(?:{fmt.pattern})$"), apply_format(fmt))
                for fmt in formats
            )
        )

    text = F.col("row.text")
    matched = docs.select(pack_row()).withColumn(
        "found", F.transform(_extract_matches(text, pattern), build_replacement)
    )
    valid_matches = F.filter(
        F.coalesce("found", F.array()), lambda match: match["value"].isNotNull()
    )
    has_pii = F.size(valid_matches) > 0
    replacements = F.transform(
        "found", lambda match: F.coalesce(match["value"], match["original"])
    )
    rewritten = matched.withColumn(
        "text",
        F.when(has_pii, _replace_matches(text, pattern, replacements)).otherwise(text),
    )
    new_cols = {
        "text": F.col("text"),
        "pseudonyms": F.transform(
            valid_matches, lambda match: match.dropFields("original")
        ),
    }
    if "n_chars" in docs.columns:
        new_cols["n_chars"] = F.when(has_pii, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unpack_rows(rewritten, **new_cols)


def get_session_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to the public demo key with a warning."""
    key = spark.conf.get(SECRET_CONFIG_KEY, PUBLIC_DEMO_KEY)
    if key == PUBLIC_DEMO_KEY:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONFIG_KEY
        )
    return key


def run_pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the corpus with the session key and count the replacements in each document."""
    pseudonymized = pseudonymize(read_corpus(spark, data_dir), get_session_key(spark))
    return pseudonymized.withColumn("n_pseudonyms", F.size("pseudonyms"))
