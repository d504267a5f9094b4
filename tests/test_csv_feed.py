"""Tests for the CSV feed reader, checked against Python's csv module. The malformed files are synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from hireloom.schemas import FEED_COLUMNS
from hireloom.sources import csv_records
from hireloom.sources.csv_feed import NULL_MARKERS, MAX_WHOLE_FILE_BYTES, read_feed_csv
from tests.awkward_tables import generate_edge_case_tables
from tests.support import in_any_order, spark_settings, collect_tuples

HEADER = ",".join(FEED_COLUMNS)


def parse_with_python_csv(files):
    records, overlong_records = [], []
    for file in files:
        header, *rows = filter(
            None,
            csv.reader(
                io.StringIO(file["content"].removeprefix(chr(0xFEFF)), newline="")
            ),
        )
        overlong_records += [
            (file["file_id"], row) for row in rows if len(row) > len(header)
        ]
        for record_no, row in enumerate(
            (row for row in rows if len(row) <= len(header)), 1
        ):
            fields = {
                name: value
                for name, value in zip(header, row, strict=False)
                if value not in NULL_MARKERS
            }
            records.append((file["file_id"], record_no, *map(fields.get, FEED_COLUMNS)))
    return in_any_order(records), sorted(overlong_records)


@pytest.mark.parametrize(
    "whole_file_bytes",
    [MAX_WHOLE_FILE_BYTES, 1000, 0],
    ids=["whole", "mixed", "in_pieces"],
)
def test_records_match_python_csv_module(spark, tmp_path, whole_file_bytes):
    multiline_text = 'line, ""quoted""\r\n\n'
    multiline_records = "".join(
        f'J{n},T,,,"{multiline_text * (n * 37 % 400)}",,,last\r\n' for n in range(12)
    )
    files = [
        *generate_edge_case_tables()["feed_files"],
        {"file_id": -3, "content": f"\n\r\n{HEADER}\n{multiline_records}"},
    ]
    for file in files:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["content"].encode())
    # Input splits this small start inside quoted fields, and some fall entirely within a single field.
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        feed = read_feed_csv(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    overlong_records = [
        (row.file_id, next(csv.reader(io.StringIO(row.record, newline=""))))
        for row in feed.overlong.collect()
    ]
    assert (
        in_any_order(feed.records),
        sorted(overlong_records),
    ) == parse_with_python_csv(files)
    assert feed.files.count() == len(files)


def test_non_numeric_file_names_get_ids_in_path_order(spark, tmp_path):
    (tmp_path / "2025").mkdir()
    (tmp_path / "2025" / "monday.csv").write_text("posting_id,title\nA,Analyst\n")
    (tmp_path / "2025" / "tuesday [late] 100%.csv.gz").write_bytes(
        gzip.compress(b'title,posting_id\n"Two\nlines",B')
    )
    (tmp_path / "_SUCCESS").write_text("not a feed")
    records_df = read_feed_csv(spark, str(tmp_path)).records.select(
        "file_id", "posting_id", "title", "source"
    )
    assert in_any_order(records_df) == [
        (1, "A", "Analyst", None),
        (2, "B", "Two\nlines", None),
    ]


def test_stray_quote_or_carriage_return_is_read_literally(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b'posting_id,title\nA,27" screens\nB,x\ry\n  \n""\n'
    )
    records_df = (
        read_feed_csv(spark, str(tmp_path))
        .records.orderBy("record_no")
        .select("posting_id", "title")
    )
    assert collect_tuples(records_df) == [
        ("A", '27" screens'),
        ("B", "x\ry"),
        ("  ", None),
        (None, None),
    ]


def test_whole_file_split_and_compressed_reads_return_same_rows(
    spark, tmp_path, monkeypatch
):
    rng = Random(2)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        '27" screens',
        "é😀",
        ',"two\nlines"',
        chr(0xFEFF),
    ]
    headers = [
        "posting_id,title,company\n",
        f'{chr(0xFEFF)}\n\n\r\n"a\n\n\nnote",title,posting_id\r\n',
    ]
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(90)))
        for _ in range(40)
    ]
    contents.append('posting_id,title\nA,"never closed\n' + "B,Analyst\n" * 30)
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 2)

    def write_and_read(extension, encode, whole_file_bytes):
        (tmp_path / extension).mkdir()
        for file_id, content in enumerate(contents):
            (tmp_path / extension / f"{file_id}.{extension}").write_bytes(
                encode(content.encode())
            )
        feed = read_feed_csv(
            spark, str(tmp_path / extension), whole_file_bytes=whole_file_bytes
        )
        return in_any_order(feed.records), in_any_order(feed.overlong)

    whole_file_result = write_and_read("csv", bytes, MAX_WHOLE_FILE_BYTES)
    assert write_and_read("txt", bytes, 0) == whole_file_result
    assert (
        write_and_read("gz", gzip.compress, MAX_WHOLE_FILE_BYTES) == whole_file_result
    )
    assert (
        whole_file_result[1]
        and [row[3] for row in whole_file_result[0] if row[0] == 40].count("Analyst")
        == 30
    )


def test_quoted_field_exceeding_max_record_length_raises(spark, tmp_path, monkeypatch):
    (tmp_path / "7.csv").write_text(
        'posting_id,title\nA,"open\n' + "B,Analyst\n" * 5000 + 'C,closed"\n'
    )
    monkeypatch.setattr(csv_records, "MAX_RECORD_CHARACTERS", 1000)
    with pytest.raises(Exception, match="7.csv has a record of over 1000 characters"):
        read_feed_csv(spark, str(tmp_path), whole_file_bytes=0)
