import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.settings import NO_BROADCASTS, configured
from tidemere.runtime import create_scratch_folder, scratch_scope
from tidemere.storage import Folder, unique_suffix
from tidemere.tables import Catalog, Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with a DST transition on the feeds' last day, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark) -> Folder:
    return create_scratch_folder(spark, "test")


@pytest.fixture
def lake(spark, folder) -> Lake:
    return Lake(
        folder / "curated", Catalog(spark, f"t{unique_suffix()}_", folder / "databases")
    )


@pytest.fixture(params=[{}, NO_BROADCASTS], ids=["small", "as if large"])
def broadcasts(request, spark):
    """Run a test with broadcasting enabled and disabled, to cover the code paths for small and large batches."""
    with configured(spark, request.param):
        yield
