"""End-to-end tests for the command-line interface."""

import inspect
from unittest.mock import Mock

import pytest

from hireloom.analyses import ANALYSES
from hireloom.cli import main
from tests.support import write_tables

POSTINGS_CSV = 'posting_id,title,location,description,salary_range\nJ1,Analyst,bengaluru,"SQL, pbi",5-7 LPA\nJ2,Analyst,,SQL,\n'


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return invoke_cli


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "ads.csv").write_text(POSTINGS_CSV)
    return tmp_path / "inbox"


def test_summary_requires_only_a_csv_directory(run, inbox):
    output = run("summary", inbox, "--held", "SQL")
    assert (
        "|skill_gap|2|PowerBI|1|NULL|GAP|" in output
        and "|locations|1|Bangalore|1|" in output
    )


def test_pipeline_runs_from_validation_to_dashboard(run, inbox, tmp_path):
    posting = {
        "ingest_seq": 1,
        "batch_id": 7,
        "posting_id": "J9",
        "title": "Analyst",
        "location": "Goa",
        "description": "R",
    }
    data_dir = write_tables(tmp_path / "tables", raw_postings=[posting])
    warehouse_dir = tmp_path / "warehouse"
    raw_path = f"{data_dir}/raw_postings.parquet"
    assert "|7|unmapped_location|false|1|1|1|" in run(
        "validate", raw_path, tmp_path / "failures"
    )
    run("load", raw_path, warehouse_dir, "--dictionaries", data_dir)
    assert "|filled_fields|count|" in run("backfill", raw_path, warehouse_dir)
    assert "|added|1|" in run("retag", warehouse_dir)
    assert "|1|loaded|NULL|2|" in run(
        "load-csv", inbox, warehouse_dir, "--mode", "strict"
    )
    assert run("compact", warehouse_dir).strip() == ""
    assert (
        len(run("dashboard", warehouse_dir, tmp_path / "dashboard").splitlines()) == 12
    )


def test_analyses_read_only_required_inputs(spark, run, awkward, tmp_path):
    run("init", tmp_path / "warehouse", "--adopt", awkward)
    assert "|Alreadyhave|" not in run(
        "analyze", "skill_gap", "--warehouse", tmp_path / "warehouse", "--held"
    )
    output = run(
        "analyze",
        "audit_batches",
        "--feed",
        f"{awkward}/raw_postings.parquet",
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(output.split()[-1]).count() == 3
    with pytest.raises(SystemExit, match="needs --profiles"):
        run("analyze", "profile_job_matches", "--warehouse", tmp_path / "warehouse")


def test_cli_supplies_required_inputs_for_every_analysis(run, monkeypatch):
    def check_inputs(name, **inputs):
        parameters = inspect.signature(ANALYSES[name]).parameters.values()
        assert {
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        } <= inputs.keys()
        return Mock()

    monkeypatch.setattr("hireloom.cli.run_analysis", check_inputs)
    for name in ANALYSES:
        run("analyze", name)


def test_check_fails_on_integrity_violations(run, tmp_path):
    run(
        "init",
        tmp_path / "warehouse",
        "--adopt",
        write_tables(tmp_path / "tables", postings=[{"posting_id": "J1"}]),
    )
    with pytest.raises(SystemExit, match="postings.title: 1 rows break not_null"):
        run("check", tmp_path / "warehouse")
