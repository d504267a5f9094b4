from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hireloom.dictionaries import Dictionaries
from hireloom.session import build_session
from hireloom.sources.store import TableStore
from tests.awkward_tables import generate_edge_case_tables
from tests.support import build_dictionary_tables, get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes any accidental conversion of TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Simulate HDFS or an object store with a file system that is accessible only through Hadoop.
        "spark.hadoop.fs.viewfs.mounttable.cluster.link./data": tmp_path_factory.mktemp(
            "remote"
        ).as_uri(),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def dictionaries(spark):
    return Dictionaries.built_in(spark)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that the test writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def sample():
    """Directory of sample tables with realistic sizes and data quality issues."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Directory of small edge-case tables with nulls, ties, hot keys and unusual text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(),
        **build_dictionary_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory in which only the dictionary tables are populated."""
    return write_tables(tmp_path_factory.mktemp("empty"), **build_dictionary_tables())


@pytest.fixture(scope="session")
def every_data_dir(sample, awkward, empty):
    """All data directories above, plus the sample variant with nulls and duplicate rows if it exists."""
    dirty_sample_dir = get_sample_dir("odd")
    return [
        sample,
        awkward,
        empty,
        *([dirty_sample_dir] if Path(dirty_sample_dir).exists() else []),
    ]


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)
