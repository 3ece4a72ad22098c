import os
from functools import partial

import pytest

from shelfcast.models import boosted, search
from shelfcast.session import build_session
from shelfcast.sources.stored import TableFolder
from shelfcast.sources.tables import SCHEMAS, literal_table
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, to expose unintended shifts of local times."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Test tables are tiny: favour fast JIT compilation, small pages and few shuffle files.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def output(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def writes(monkeypatch, spark):
    """Record the DataFrames written during a test, in order."""
    dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    return dfs


@pytest.fixture
def short_trials(monkeypatch):
    """Scale `n_estimators` down by a factor of 20 in hyperparameter search trials."""
    distribution = search.whole(search.log_uniform(5, 100))
    monkeypatch.setitem(boosted.SEARCH_SPACE, "n_estimators", distribution)
