import os
from pathlib import Path

import pytest

from softrec.operators import joins
from softrec.runtime import build_session
from softrec.sources.inputs import Inputs
from tests import endpoint, shop

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The test tables are tiny, so compilation dominates the runtime.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_tables(data_root):
    tables = shop.build_edge_case_tables(data_root / "sf0.001")
    return {
        **tables,
        "endpoint_calls": endpoint.with_edge_case_calls(tables["endpoint_calls"]),
    }


@pytest.fixture(scope="session")
def shop_dir(shop_tables, tmp_path_factory) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("shop"), shop_tables)


@pytest.fixture
def inputs(spark, shop_dir) -> Inputs:
    return Inputs(spark, shop_dir)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and lowering the hot key threshold to a few rows."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
