"""Queries on device telemetry, a raw JSON table with schema drift: fields are added, removed and change type."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.functions.json import ARRAY, BIGINT, BOOLEAN, DOUBLE, IDENTIFIER, STRING
from tidemere.jobs.crawler import FOLDER_COLUMN, JsonCrawler
from tidemere.jobs.source_crawler import crawl_source
from tidemere.jobs.table_upsert import upsert_table
from tidemere.operators.discovery import discover_columns, sample_lines
from tidemere.operators.schema import conform_to_schema, merge_schemas
from tidemere.plans.job_specs import JobSpec
from tidemere.queries.workspace import Workspace
from tidemere.runtime import as_schema, run_in_parallel, materialize
from tidemere.sources.json_lines import (
    IS_MALFORMED,
    REJECTED_VALUES,
    JsonSchema,
    write_json_folders,
)
from tidemere.tables import KeyedTable
from tidemere.tables.catalog import CatalogEntry

DEVICE_JOB = JobSpec(
    name="device",
    source_database="telemetry_raw",
    source_table="device",
    datasource="telemetry",
    primary_key="device_id",
    ranking="ts",
    tie_break="line_id",
    dropped=("body", IS_MALFORMED),
    parse_once=True,
)

# Fields required for the merge. Devices send their id as either a number or a string.
_MERGE_FIELD_TYPES = {"device_id": IDENTIFIER, "ts": BIGINT, "Op": STRING}


def _sampled_lines(workspace: Workspace) -> DataFrame:
    return sample_lines(workspace.data.table("device_lines"))


def _split_into_deliveries(workspace: Workspace) -> list[DataFrame]:
    lines = workspace.data.table("device_lines")
    return [lines.filter("batch_no <= 12"), lines.filter("batch_no > 12")]


def _register_typed_view(workspace: Workspace, schema: JsonSchema) -> CatalogEntry:
    """Register the JSON lines in the raw database and define the device view over them with the given schema."""
    lines = workspace.raw_table(DEVICE_JOB.source_database, "device_lines")
    devices = workspace.catalog.entry(
        DEVICE_JOB.source_database, DEVICE_JOB.source_table
    )
    devices.define_view(schema.query(str(lines), lines.read().columns))
    return devices


def _create_device_crawler(workspace: Workspace, **options) -> JsonCrawler:
    entry = workspace.catalog.entry(DEVICE_JOB.source_database, DEVICE_JOB.source_table)
    return JsonCrawler(
        entry, workspace.raw.root.create(), workspace.root / "crawler", **options
    )


def _add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add null columns for any fields in `schema` that have not yet appeared in the data."""
    return conform_to_schema(df, merge_schemas(df.schema, as_schema(schema)))


def catalog_read_json_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read old and new JSON lines through the catalog using a single declared nested schema.

    Returns one row per line. Malformed lines are flagged rather than dropped, and fields with the wrong
    type are null.
    """
    field_types = {
        "device_id": IDENTIFIER,
        "ts": BIGINT,
        "model": STRING,
        "battery": DOUBLE,
        "app.version": STRING,
        "app.channel": STRING,
        "screen.width": BIGINT,
        "codecs": ARRAY,
    }
    devices = _register_typed_view(
        Workspace(spark, sf_dir), JsonSchema.declare(field_types)
    )
    return devices.read().selectExpr(
        "line_id",
        IS_MALFORMED,
        "device_id",
        "ts",
        "model",
        "battery",
        "app.version AS app_version",
        "app.channel AS app_channel",
        "screen.width AS screen_width",
        "array_size(codecs) AS n_codecs",
    )


def raw_to_processed_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl all lines, register them as a raw table, and upsert that table into the processed layer.

    Lines without a valid device id are quarantined with their raw text. Returns each live device's latest record.
    """
    workspace = Workspace(spark, sf_dir)
    declared_schema = JsonSchema.declare(
        {**_MERGE_FIELD_TYPES, "model": STRING, "app.version": STRING}
    )
    discovered_columns = discover_columns(workspace.data.table("device_lines"))
    _register_typed_view(workspace, declared_schema.extended(discovered_columns))
    devices = upsert_table(DEVICE_JOB, workspace.lake.root, catalog=workspace.catalog)
    return devices.read().selectExpr(
        "device_id", "line_id", "ts", "Op AS op", "model", "app.version AS app_version"
    )


def raw_to_processed_recrawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl JSON files in storage and upsert the resulting table, then repeat after more files land.

    The crawler and job only see the files, so ties are broken by folder and raw text. The second crawl adds
    columns and widens `battery` to double. Returns each live device's latest record and all rejected lines.
    """
    workspace = Workspace(spark, sf_dir)
    required_fields = {**_MERGE_FIELD_TYPES, "model": STRING, "screen.width": BIGINT}
    declared_schema = JsonSchema.declare(required_fields, may_widen={"battery": BIGINT})
    job = replace(DEVICE_JOB, tie_break=f"{FOLDER_COLUMN},body")
    for lines in _split_into_deliveries(workspace):
        write_json_folders(lines, workspace.raw.root)
        _create_device_crawler(workspace, declared=declared_schema).crawl(
            per_folder=None
        )
        devices = upsert_table(job, workspace.lake.root, catalog=workspace.catalog)

    processed_df = devices.read().selectExpr(
        "device_id",
        f"{FOLDER_COLUMN} AS folder",
        "ts",
        "model",
        "double(battery) AS battery",
        "screen.width AS screen_width",
        "string(NULL) AS rejected_body",
    )
    rejected_df = _add_missing_columns(
        devices.rejected.read(), "body string"
    ).selectExpr("body AS rejected_body")
    return processed_df.unionByName(rejected_df, allowMissingColumns=True)


def crawl_raw_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema from a sample of each folder's files, then register the table and its folders.

    Returns every column, including nested fields, with its type, its nullability and the number of sampled
    files that contain it.
    """
    workspace = Workspace(spark, sf_dir)
    folders = write_json_folders(
        workspace.data.table("device_lines"), workspace.raw.root
    )
    discovered_columns = _create_device_crawler(workspace).crawl_lines(
        _sampled_lines(workspace), folders
    )
    return discovered_columns.select(
        F.array_join("path", ".").alias("column_path"),
        "column_type",
        "nullable",
        "n_files",
    )


def crawl_merge_new_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl two batches in sequence without sampling. The second crawl adds columns but never drops or retypes any.

    This keeps existing queries working as the source schema evolves. Returns every column with its type,
    the crawls that found it, and whether their inferred types conflict.
    """
    workspace = Workspace(spark, sf_dir)
    crawler = _create_device_crawler(workspace, widen=False)
    for lines in _split_into_deliveries(workspace):
        crawler.crawl_lines(lines, write_json_folders(lines, workspace.raw.root))

    found_by = (
        F.when(F.col("last_crawl") == 0, "first")
        .when(F.col("first_crawl") == 0, "both")
        .otherwise("second")
    )
    return crawler.inventory().select(
        F.array_join("path", ".").alias("column_path"),
        "column_type",
        found_by.alias("found_by"),
        "type_conflict",
    )


def crawl_group_folders_into_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl a raw zone with one folder per source table and day, without prior knowledge of its layout.

    Returns one row per discovered table, with its partition columns and its partition, file and column
    counts. Tables with identical schemas, such as plays and previews, remain separate.
    """
    workspace = Workspace(spark, sf_dir)
    date_partition = F.concat(
        F.lit("landed_on="), F.col("landed_at").cast("date").cast("string")
    )
    run_in_parallel(
        spark,
        lambda feed: workspace.raw.publish(workspace.raw.stage(feed, date_partition)),
        workspace.data.feeds(),
    )
    write_json_folders(workspace.data.table("device_lines"), workspace.raw.root)
    return crawl_source(
        workspace.raw.root, "film_service_raw", catalog=workspace.catalog
    )


def _merge_with_schema_evolution(
    workspace: Workspace, schema: JsonSchema
) -> KeyedTable:
    """Merge two batches in sequence, parsing each with only the columns discovered so far."""
    devices = KeyedTable(
        workspace.lake, replace(DEVICE_JOB.table_spec(), commit_column="commit_no")
    )
    for lines in _split_into_deliveries(workspace):
        schema = schema.extended(discover_columns(lines))
        devices.merge(materialize(schema.read(lines), "parsed"))
    return devices


def merge_new_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert two batches while the source adds top-level and nested fields and stops sending `pairing_word`.

    Columns are added when they first appear and are never dropped. Returns the live devices with both old
    and new columns.
    """
    optional_fields = {
        "pairing_word": STRING,
        "app.version": STRING,
        "app.channel": STRING,
        "screen.width": BIGINT,
        "screen.glow.enabled": BOOLEAN,
    }
    devices = _merge_with_schema_evolution(
        Workspace(spark, sf_dir),
        JsonSchema.declare(_MERGE_FIELD_TYPES, optional=optional_fields),
    )
    projected_schema = (
        "pairing_word string, app struct<version string, channel string>, "
        "screen struct<width bigint, glow struct<enabled boolean>>"
    )
    return _add_missing_columns(devices.read(), projected_schema).selectExpr(
        "device_id",
        "line_id",
        "pairing_word",
        "app.version AS app_version",
        "app.channel AS app_channel",
        "screen.width AS screen_width",
        "screen.glow.enabled AS screen_glow_enabled",
    )


def merge_changed_column_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continue loading after `battery` changes from integers to fractional values or to an incompatible type.

    Fractional values widen the stored column if all existing values can be cast losslessly; otherwise the
    merge raises `IncompatibleSchema` and leaves the table unchanged. Any other type is rejected: the column
    stays numeric, and the value is stored separately as JSON text. Returns each device's battery level or
    rejected value, the column type when the row was written, and the current column type.
    """
    schema = JsonSchema.declare(_MERGE_FIELD_TYPES, may_widen={"battery": BIGINT})
    devices = _merge_with_schema_evolution(Workspace(spark, sf_dir), schema)
    commits = map(devices.store.retained, range(devices.store.head().number + 1))
    battery_types = [
        commit.schema["battery"].dataType.simpleString() for commit in commits
    ]
    return _add_missing_columns(
        devices.read(), f"battery double, {REJECTED_VALUES} map<string, string>"
    ).select(
        "device_id",
        "line_id",
        "battery",
        F.col(REJECTED_VALUES)["battery"].alias("refused_battery"),
        F.lit(battery_types)[F.col("commit_no")].alias("written_as"),
        F.lit(battery_types[-1]).alias("stored_as"),
    )
