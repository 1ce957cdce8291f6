import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from starcast.plans.baseline_sql import RULE_CLASS_REPORT
from starcast.plans.scoring import final_model_publish
from tests import odd_shop
from tests.support import run_sql


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone with DST transitions to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        # Test jobs are too short to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_shop.write_tables(
        tmp_path_factory.mktemp("odd"), odd_shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0)
        for name, table in odd_shop.make_edge_case_tables().items()
    }
    return odd_shop.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def published(spark, medium_dir, tmp_path_factory) -> SimpleNamespace:
    """Publish a model trained on the medium dataset and return its ``folder`` and ``held_out`` predictions."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    return SimpleNamespace(
        folder=model_dir,
        held_out=final_model_publish(spark, medium_dir, model_dir).collect(),
    )


@pytest.fixture(scope="session")
def rule_precision(medium_dir) -> float:
    """Return the rule-based baseline's macro precision on the medium dataset."""
    report_rows = run_sql(medium_dir, RULE_CLASS_REPORT).to_pylist()
    return next(row["precision"] for row in report_rows if row["line"] == "macro_avg")
