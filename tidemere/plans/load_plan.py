"""Determine the load mode for each changed table: append, initial load or incremental merge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import SOURCE_TABLE
from tidemere.operators.monitoring import changed_tables
from tidemere.plans.settings import parse_settings, setting_name
from tidemere.tables.spec import COPY_ON_WRITE, MERGE_ON_READ

# Load modes.
APPEND = "append"
INITIAL = "initial"
INCREMENTAL = "incremental"
INVALID = "invalid"


def plan_loads(
    changes: DataFrame,
    settings: DataFrame,
    catalog_entries: DataFrame,
    storage_types: Sequence[str] = (COPY_ON_WRITE, MERGE_ON_READ),
) -> DataFrame:
    """Dry-run the lake loader and return the load mode for each changed table and storage type.

    `catalog_entries` lists the existing tables by `database_name` and `table_name`. A merge-on-read
    table is considered to exist if its read-optimised view is in the catalog.
    """
    candidates = (
        changed_tables(changes)
        .withColumn("setting_name", setting_name())
        .join(parse_settings(settings), "setting_name", "left")
        .withColumn("storage_type", F.explode(F.lit(list(storage_types))))
    )
    suffix = F.when(F.col("storage_type") == MERGE_ON_READ, "_ro").otherwise("")
    existing_tables = catalog_entries.selectExpr(
        "database_name AS schema_name", "table_name AS entry", "true AS listed"
    )
    target_exists = F.col("listed").isNotNull()
    load_mode = (
        F.when(~F.col("is_object"), INVALID)
        .when(F.col("primary_key").isNull(), APPEND)
        .when(target_exists, INCREMENTAL)
        .otherwise(INITIAL)
    )
    return (
        candidates.withColumn("entry", F.concat("table_name", suffix))
        .join(existing_tables, ["schema_name", "entry"], "left")
        .select(
            *SOURCE_TABLE,
            "storage_type",
            "n_rows",
            "primary_key",
            "partition_key",
            target_exists.alias("target_exists"),
            load_mode.alias("load_mode"),
        )
    )
