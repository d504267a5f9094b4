"""Edge-case tables that guarantee only the key constraints. All names and texts, corrupted or not, are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from hireloom.dictionaries import CATALOG_SKILLS
from hireloom.schemas import COUNTER_COLUMNS, FEED_COLUMNS

NBSP = chr(0xA0)
BLANKS = [None, "", " ", f"\t{NBSP}\n"]
START_TIME = datetime(2025, 2, 20, 2, 30)

TITLES = [
    "Analyst",
    "Analyst",
    "Sr. BI Developer (Contract)",
    "JUNIOR BI DEVELOPER",
    "विश्लेषक",
    "",
    "- -",
]
COMPANIES = [
    "Acme",
    "ACME",
    "A.c.m.e",
    "Acme Ltd",
    "Bolt",
    "bolt ",
    "Çedille",
    "çedille",
    "???",
    "!!",
    "",
    None,
]
CITIES = ["Pune", "Pune", "Pune", "Delhi", "Unknown", "pune", "", None]
SOURCES = ["alpha", "alpha", "beta", "Beta", "", None]
LOCATIONS = [
    *BLANKS,
    "PUNE",
    f"Bengaluru{NBSP}",
    "pune, mh",
    "new delhi ncr",
    "navi-mumbai",
    "o'fallon 5a",
    "MAHÉ",
    "पुणे",
]
DATES = [
    *BLANKS,
    "2024-3-5",
    "31/02/2024",
    "29/02/2024",
    "05-mar-2024",
    "MAY  2023",
    "5 May, 2024",
    "0000-01-01",
    "soon",
]
SALARIES = [
    *BLANKS,
    "9-6 LPA",
    "2.675 LPA",
    "999.994",
    "5 to 999.995",
    "INR 8,00,000 - 11,00,000",
    "Negotiable",
    "0",
]
TEXTS = [
    *BLANKS,
    "N/A",
    'say "SQL",\r\nthen R&D\\',
    "Excel/VBA 🚀",
    "Advanced Excel; my_sql_db\rdbt",
    "python3 " * 5000 + "GCP",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the data tables. One hot posting makes up a third of the feed, and batches do not follow ``ingest_seq``."""
    rng = Random(seed)
    choice = rng.choice
    skill_names = [*rng.sample(CATALOG_SKILLS, 18), "Retired"]
    skill_ids = rng.sample(range(1, 500), len(skill_names))
    stored_ids = [f"JOB{number}" for number in range(150)]
    feed_ids = [
        None,
        "",
        "job140",
        " JOB140",
        *(f"JOB{number}" for number in range(135, 190)),
    ]

    def make_description() -> str | None:
        return choice([choice(TEXTS), ", ".join(rng.sample(CATALOG_SKILLS[::3], 4))])

    def make_timestamp() -> datetime | None:
        offset = timedelta(days=7 * rng.randrange(6), microseconds=choice([0, 0, 1]))
        return choice([None, *[START_TIME + offset] * 9])

    def make_feed_row() -> dict:
        values = (
            TITLES * 3 + [None],
            COMPANIES,
            LOCATIONS,
            [make_description()],
            DATES,
            SALARIES,
            SOURCES,
        )
        posting_id = "JOB149" if rng.random() < 1 / 3 else choice(feed_ids)
        row = dict(zip(FEED_COLUMNS, (posting_id, *map(choice, values)), strict=True))
        row["company"] = row["company"] if rng.random() < 0.1 else f"Firm {posting_id}"
        unchanged_fields = {
            "title": "Analyst",
            "salary_range": None,
            "description": "SQL",
        }
        return (
            row | unchanged_fields
            if posting_id == "JOB149" and rng.random() < 0.7
            else row
        )

    def make_posting(posting_id: str) -> dict:
        return {
            "posting_id": posting_id,
            "title": choice(TITLES),
            "company_id": choice([3, 3, 3, 6, None]),
            "location_raw": choice(LOCATIONS),
            "location_clean": choice(CITIES),
            "posted_date": choice(
                [
                    None,
                    *(
                        date(2024, 1, 1) + timedelta(days)
                        for days in (-900, 0, 0, 45, 91, 200, 245)
                    ),
                ]
            ),
            "salary_min_lpa": choice(
                [None, Decimal("0.00"), Decimal("4.05"), Decimal("4.10")]
            ),
            "salary_max_lpa": choice(
                [
                    None,
                    *map(
                        Decimal,
                        ("0.00", "6.25", "8.10", "8.10", "8.20", "32.40", "999.99"),
                    ),
                ]
            ),
            "source": choice(SOURCES),
            "description": make_description(),
            "loaded_at": choice(
                [make_timestamp(), datetime(2025, 3, 9, 2, 30, 0, 123456)]
            ),
        }

    def make_csv_content(num_records: int) -> str:
        header = rng.sample([*FEED_COLUMNS, "page"], 9)
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer,
            quoting=choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=choice(["\n", "\r\n"]),
        )
        writer.writerow(header)
        for _ in range(num_records):
            row = make_feed_row()
            writer.writerow(
                [*(row.get(name) for name in header), "", "extra"][
                    : choice([9] * 9 + [7, 10, 11])
                ]
            )
            buffer.write(choice(["", "", "", "\n", "\r\n"]))
        return choice(["", chr(0xFEFF)]) + buffer.getvalue().rstrip(
            choice(["", "\r\n"])
        )

    requests = [
        {
            "request_id": n,
            "posting_id": choice(feed_ids[:24]),
            "skill_id": None,
            "requested_at": make_timestamp(),
        }
        for n in range(30)
    ]
    requests += [
        {
            "request_id": 90 + n,
            "posting_id": "JOB149",
            "skill_id": skill_id,
            "requested_at": START_TIME,
        }
        for n, skill_id in enumerate([skill_ids[0], -1])
    ]
    profile_skills = [*skill_names, "sql", " SQL", "", None]
    return {
        "raw_postings": [
            {
                "ingest_seq": seq,
                "batch_id": choice([-4, 2, 2, 9]),
                "scraped_at": make_timestamp(),
                **make_feed_row(),
            }
            for seq in rng.sample(range(-50, 10**12), 240)
        ],
        "feed_files": [
            {"file_id": n, "content": make_csv_content(size)}
            for n, size in zip((10, 9, 100, 11, 2, 40, 41), (25, 3, 4, 0, 2, 3, 30))
        ],
        "companies": [
            {"company_id": 3 * n + 3, "company_name": name}
            for n, name in enumerate(["Acme", "Zed", "ZED", "##"])
        ],
        "skills": [
            {
                "skill_id": n,
                "skill_name": name,
                "skill_category": choice(["Tool", "Cloud", "", None]),
            }
            for n, name in zip(skill_ids, skill_names, strict=True)
        ],
        "postings": [make_posting(posting_id) for posting_id in stored_ids],
        "posting_skills": [
            {"posting_id": posting_id, "skill_id": skill_id}
            for posting_id in stored_ids
            for skill_id in sorted(
                {
                    choice(skill_ids[: choice([5, 18])])
                    for _ in range(choice([0, 1, 3, 3, 5, 5, 8, 40]))
                }
            )
        ],
        "load_log": [
            {
                "load_id": 2 * n,
                "run_timestamp": make_timestamp(),
                "notes": choice(TEXTS[:6]),
            }
            | {
                counter: choice([None, 0, 1, 37, 787, 800, -1])
                for counter in COUNTER_COLUMNS
            }
            for n in range(40)
        ],
        "seeker_profiles": [
            {
                "profile_id": n,
                "city": choice([*CITIES, "Atlantis"]),
                "held_skills": rng.choices(profile_skills, k=size) if n else None,
            }
            for n, size in enumerate([0, 0, 1, 2, 4, 6, 9, 14, 25, 60] * 4)
        ],
        "removal_requests": requests + requests[::4],
    }
