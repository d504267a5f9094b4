import itertools
import re
from datetime import datetime
from ipaddress import IPv4Address, IPv6Address

import pytest
from pyspark.sql import functions as F

from hireloom.llm.feistel import permute
from hireloom.llm.pseudonyms import PUBLIC_DEMO_KEY, pseudonymize, run_pseudonymize
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import in_any_order, collect_tuples

# The key and all PII in this module are synthetic test data.
KEY = "test key"
PII_VALUES = [
    ("email", "Ann.Lee42@mail.example.com"),
    ("email", "ann.lee42@mail.example.com"),
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8:85a3::8a2e:370:7334"),
    ("ipv6", "2001:0DB8:0000:0000:0000:FF00:0042:8329"),
    ("mac", "00:00:5e:00:53:af"),
    ("mac", "00-00-5E-00-53-AF"),
    ("ssn", "667-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("date", "2020-02-29"),
    ("date", "29.02.2020"),
    ("date", "29/02/2020"),
    ("date", "February 29, 2020"),
]
PII_TEXT = "Reach " + " or ".join(value for _, value in PII_VALUES) + "."


@pytest.fixture(scope="module")
def rewritten(spark):
    return pseudonymize(
        make_documents(
            spark, [PII_TEXT, "电话202-555-0143 4111111111111111, at 2020-02-29T10:00"]
        ),
        KEY,
    ).collect()


def get_pseudonyms_by_kind(row, kind: str) -> list[str]:
    return [pseudonym.value for pseudonym in row.pseudonyms if pseudonym.kind == kind]


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(card: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )


def test_feistel_network_is_invertible_permutation(spark):
    domain = list(itertools.product(range(7), range(10), range(3)))
    symbols_df = create_local_table(spark, zip(domain), "symbols array<int>")
    radices, key = F.lit([7, 10, 3]), F.lit(KEY)
    permuted_df = symbols_df.withColumn(
        "image", permute(F.col("symbols"), radices, key)
    )
    rows = permuted_df.withColumn(
        "back", permute(F.col("image"), radices, key, inverse=True)
    ).collect()
    assert sorted(tuple(row.image) for row in rows) == domain
    assert all(row.back == row.symbols for row in rows)
    assert sum(row.image == row.symbols for row in rows) < 6


def test_replaces_all_pii_and_preserves_format(rewritten):
    row, expected_text = rewritten[0], PII_TEXT
    for (kind, value), pseudonym in zip(PII_VALUES, row.pseudonyms, strict=True):
        assert pseudonym.kind == kind and value not in row.text
        assert shape(pseudonym.value) == shape(value) or "February" in value
        expected_text = expected_text.replace(value, pseudonym.value)
    assert (row.text, row.n_chars) == (expected_text, len(expected_text))


def test_pseudonyms_pass_format_validation(rewritten):
    row = rewritten[0]
    assert all(
        passes_luhn(extract_digits(card))
        for card in get_pseudonyms_by_kind(row, "card")
    )
    iban = get_pseudonyms_by_kind(row, "iban")[0].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert IPv4Address(get_pseudonyms_by_kind(row, "ipv4")[0]) and all(
        map(IPv6Address, get_pseudonyms_by_kind(row, "ipv6"))
    )
    assert (
        len(
            {
                int(re.sub("[:-]", "", address), 16)
                for address in get_pseudonyms_by_kind(row, "mac")
            }
        )
        == 1
    )


def test_detects_pii_adjacent_to_other_tokens(spark):
    texts = [
        "BE68 5390 0754 7034 BIC",
        "ES91 2100 0418 4502 0005 1332 250 EUR",
        "MAC:00:00:5e:00:53:af up",
    ]
    rows = pseudonymize(make_documents(spark, texts), KEY).collect()
    assert [row.text.replace(row.pseudonyms[0].value, "_") for row in rows] == [
        "_ BIC",
        "_ 250 EUR",
        "MAC:_ up",
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten):
    first, second = rewritten
    assert len({email.lower() for email in get_pseudonyms_by_kind(first, "email")}) == 1
    assert (
        len(
            {
                extract_digits(card)
                for card in get_pseudonyms_by_kind(first, "card")[:2]
                + get_pseudonyms_by_kind(second, "card")
            }
        )
        == 1
    )
    assert (
        len(
            {
                extract_digits(phone)[-10:]
                for phone in get_pseudonyms_by_kind(first, "phone")[:2]
                + get_pseudonyms_by_kind(second, "phone")
            }
        )
        == 1
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%B %d, %Y", "%Y-%m-%d"]
    date_format_pairs = zip(
        get_pseudonyms_by_kind(first, "date") + get_pseudonyms_by_kind(second, "date"),
        date_formats,
        strict=True,
    )
    assert len({datetime.strptime(*pair) for pair in date_format_pairs}) == 1


def test_restoring_values_requires_original_key(spark, rewritten):
    docs = make_documents(spark, [rewritten[0].text])
    assert pseudonymize(docs, KEY, inverse=True).first().text == PII_TEXT
    wrong_key_text = pseudonymize(docs, "other key", inverse=True).first().text
    assert not any(value in wrong_key_text for _, value in PII_VALUES)


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    texts = [
        "4111111111111112 256.1.1.1 1.2.3.4.5 000-12-3456 2021-02-29 1850-01-01 31/31/2020 GB00WEST12345698765432",
        "pi is 3.4111111111111111 in version 2.0 of 1999; write to a@b, or see f4111111111111111e",
        "2020:12:31 face::add 2001::1::2 20-02-29-10-00-00 de:ad:be:ef:00:11:22:aa",
        "9" * 100_000 + " " + "a." * 50_000 + "@",
    ]
    result_df = pseudonymize(
        with_conflicting_columns(make_documents(spark, texts, EDGE_CASE_ROWS)), KEY
    )
    assert in_any_order(result_df.select(result_df.columns[:5])) == in_any_order(
        make_documents(spark, texts, EDGE_CASE_ROWS)
    )
    assert collect_tuples(
        result_df.select("pseudonyms", "found", "row").distinct()
    ) == [([], "extra", "extra")]
    assert pseudonymize(make_documents(spark), KEY).isEmpty()


def test_sample_pii_is_replaced_and_can_be_restored(spark, sample):
    result_df = run_pseudonymize(spark, sample)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    result_df = materialize(result_df)
    before = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    after = dict(result_df.select("doc_id", "text").collect())
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    for doc_id, text in before.items():
        values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert (after[doc_id] != text) == bool(values) and not any(
            value in after[doc_id] for value in values
        )
    assert (
        dict(
            pseudonymize(result_df, PUBLIC_DEMO_KEY, inverse=True)
            .select("doc_id", "text")
            .collect()
        )
        == before
    )
