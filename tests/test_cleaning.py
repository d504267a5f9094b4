"""Tests for field-level parsing. The malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from hireloom.functions.numbers import compute_decimal_means, rounded_ratio
from hireloom.functions.salaries import to_stored_band
from hireloom.functions.text import WHITE_SPACE, fingerprint, is_blank, title_case
from hireloom.operators.audit import audit_batches
from hireloom.operators.cleaning import (
    clean_dates,
    clean_locations,
    clean_postings,
    clean_salaries,
)
from hireloom.sources.tables import create_local_table
from tests.awkward_tables import NBSP
from tests.support import feed, collect_tuples

DATE_CASES = {
    date(2024, 3, 5): [
        *("2024-03-05", "05/03/2024", "05-Mar-2024", "05 March, 2024"),
        *(
            "2024-3-5",
            "5/3/2024",
            "5-MAR-2024",
            "5 march, 2024",
            "\t2024-03-05 ",
            f"5{NBSP}March,\n2024\n",
        ),
    ],
    date(2024, 3, 1): ["Mar 2024", "mar   2024"],
    date(2024, 2, 29): ["29/02/2024"],
    date(1582, 10, 10): ["1582-10-10"],
    date(1, 1, 1): ["Jan 0001"],
    None: [
        *(
            "31/02/2024",
            "29/02/1500",
            "03/25/2024",
            "05/03/24",
            "0000-01-01",
            "+12024-03-05",
            "2024-00-10",
        ),
        *(
            "March 2024",
            "05 Mar, 2024",
            "05 March 2024",
            "5-Sept-2024",
            "2024-03-05 10:00",
            "२०२४-03-05",
        ),
        *("2024", "yesterday", "", None),
    ],
}

SALARY_CASES = {
    (5, 7): ["₹5L - ₹7L PA", "5-7 LPA", "Rs 5L to 7L per annum", "7-5 LPA"],
    (8, 11): ["INR 8,00,000 - 11,00,000"],
    (4.5, 4.5): ["4.5 LPA"],
    (5, 5): ["Rs.5L"],
    (2, 4): ["2-4 years, 6 LPA"],
    (50, 50): ["50k per month"],
    (100, 100): ["INR 1,00,00,000"],
    (550000, 550000): ["INR 5,50,000"],
    (12, 12): ["1INR2", "1R₹s2"],
    (None, None): ["Negotiable", "५ लाख", "  ", None],
}

LOCATION_CASES = {
    "Bangalore": [" bangalore ", "BENGALURU, KARNATAKA", f"\tBengaluru{NBSP}"],
    "Delhi": ["delhi NCR"],
    "New  Delhi": ["new  delhi"],
    "Navi-Mumbai": [" navi-mumbai "],
    "Kochi, Kl": ["KOCHI, KL"],
    "O'Fallon": ["o'fallon"],
    "Sector 5A": ["sector 5a"],
    "São Paulo": ["são paulo"],
    "": ["  ", NBSP],
    "Unknown": ["", None],
}


def create_text_df(spark, values):
    return create_local_table(spark, [(value,) for value in values], "text string")


def get_expected_by_text(cases):
    return {text: expected for expected, inputs in cases.items() for text in inputs}


def test_parses_dates(spark):
    expected = get_expected_by_text(DATE_CASES)
    assert (
        dict(collect_tuples(clean_dates(create_text_df(spark, expected), "text")))
        == expected
    )


def test_date_formats_are_configurable(spark):
    parsed_df = clean_dates(
        create_text_df(spark, ["2024.03.05", "2024-03-05"]),
        "text",
        {"yyyy.MM.dd": r"[\d.]{10}"},
    )
    assert [row.posted_date_parsed for row in parsed_df.collect()] == [
        date(2024, 3, 5),
        None,
    ]


def test_parses_salaries(spark):
    expected = get_expected_by_text(SALARY_CASES)
    assert {
        row[0]: row[1:]
        for row in collect_tuples(
            clean_salaries(create_text_df(spark, expected), "text")
        )
    } == expected


def test_stored_band_rounds_half_up_and_nulls_both_bounds_on_overflow(spark):
    bands_df = clean_salaries(
        create_text_df(spark, ["1.005-2.675", "999.994", "5-999.995", "9" * 400]),
        "text",
    )
    assert collect_tuples(bands_df.withColumns(to_stored_band()).drop("text")) == [
        (Decimal("1.01"), Decimal("2.68")),
        (Decimal("999.99"), Decimal("999.99")),
        (None, None),
        (None, None),
    ]


def test_normalizes_locations(spark, dictionaries):
    expected = get_expected_by_text(LOCATION_CASES)
    assert (
        dict(
            collect_tuples(
                clean_locations(
                    create_text_df(spark, expected),
                    dictionaries.location_spellings,
                    "text",
                )
            )
        )
        == expected
    )


def test_title_case_matches_python(spark):
    rng = Random(1)
    samples = ["".join(rng.choices("aBzéÉßǆяЯ5 -'_पु中🚀", k=8)) for _ in range(500)]
    assert [
        row[0]
        for row in create_text_df(spark, samples).select(title_case("text")).collect()
    ] == [s.title() for s in samples]


def test_is_blank_handles_unicode_whitespace(spark):
    zero_width_space = chr(0x200B)
    flags_df = create_text_df(
        spark, [None, "", WHITE_SPACE, zero_width_space, f"{WHITE_SPACE}x"]
    ).select(is_blank("text"))
    assert [row[0] for row in flags_df.collect()] == [True, True, True, False, False]


def test_fingerprint_distinguishes_long_strings_differing_in_last_character(spark):
    samples = ["", "a", "a" * 63, "a" * 64, "a" * 50_000 + "b", "a" * 50_000 + "c"]
    assert create_text_df(spark, samples).select(
        fingerprint(F.col("text"))
    ).distinct().count() == len(samples)


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    ratios = [
        (62_499_999_999, 10**10),
        (625, 100),
        (-625, 100),
        (625, -100),
        (-1, 1000),
        (2**62, 2**62 - 1),
        (0, 7),
    ]
    df = create_local_table(
        spark, [*ratios, (1, 0), (None, 1), (1, None)], "top long, bottom long"
    )
    expected = [
        float((Decimal(num) / denom).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for num, denom in ratios
    ]
    assert [
        row[0] for row in df.select(rounded_ratio(df.top, df.bottom, 1)).collect()
    ] == expected + [None] * 3


def test_salary_mean_uses_decimal_arithmetic_and_handles_extreme_values(spark):
    rows = [
        ("half", 8.1, 3),
        ("half", 8.2, 3),
        ("half", None, 9),
        ("huge", 3e40, 1),
        ("huge", 1.0, 1),
        ("none", None, 1),
        ("just below", 6.2499999999, 10),
        ("tipped", 12.499999999999998, 1),
        ("tipped", 2e-15, 1),
        ("endless", float("inf"), 1),
        ("endless", 5e-324, 1),
    ]
    means_df = compute_decimal_means(
        create_local_table(spark, rows, "name string, pay double, count long"),
        "name",
        "pay",
        1,
    )
    assert {name: stats for name, *stats in means_df.collect()} == {
        "half": [15, 6, 8.2],
        "huge": [2, 2, 1.5e40],
        "none": [1, 0, None],
        "just below": [10, 10, 6.2],
        "tipped": [2, 2, 6.3],
        "endless": [2, 2, float("inf")],
    }


def test_means_match_exact_fractions_across_magnitudes(spark):
    rng = Random(4)
    exponents = [-320, -30, -12, -11, -10, -3, 0, 3, 25, 290]
    rows = [
        (
            group,
            float(f"{rng.randrange(10**12)}e{rng.choice(exponents)}"),
            rng.choice([1, 7, 10**15]),
        )
        for group in [*range(60)] * 3
    ]
    means_df = compute_decimal_means(
        create_local_table(spark, rows, "key long, pay double, count long"),
        "key",
        "pay",
        1,
    )
    for key, _, non_null_count, mean in means_df.collect():
        exact_mean = (
            sum(
                Fraction(repr(pay)) * count
                for group, pay, count in rows
                if group == key
            )
            / non_null_count
        )
        assert mean == float(Fraction((exact_mean * 20 + 1) // 2, 10))


def test_cleaning_and_audit_use_only_the_first_duplicate(spark, dictionaries):
    raw_df = feed(
        spark,
        {
            "ingest_seq": 9,
            "posting_id": "A",
            "description": "SQL",
            "salary_range": "5 LPA",
        },
        {
            "ingest_seq": 2,
            "posting_id": "A",
            "description": " ",
            "salary_range": "Negotiable",
        },
    ).repartition(2)
    cleaned_df = clean_postings(raw_df, dictionaries)
    assert collect_tuples(
        cleaned_df.select("ingest_seq", "skills_found", "salary_max_lpa")
    ) == [(2, [], None)]
    assert collect_tuples(audit_batches(raw_df)) == [(1, 2, 1, 1, 0, 1)]
