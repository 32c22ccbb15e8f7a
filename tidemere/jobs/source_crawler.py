"""Source crawler: discover and register all tables in a directory tree of Parquet and JSON files."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemere.errors import IncompatibleSchema
from tidemere.functions.names import parent_folder
from tidemere.jobs.crawler import (
    JsonCrawler,
    build_folder_layout,
    get_lines_table_entry,
)
from tidemere.operators.discovery import FILES_PER_FOLDER, sample_files
from tidemere.operators.folders import group_folders
from tidemere.operators.schema import merge_schemas, can_read_without_rewrite
from tidemere.runtime import (
    collect_metadata,
    run_in_parallel,
    materialize,
    create_small_df,
)
from tidemere.sources.files import list_files, read_files
from tidemere.sources.footers import describe_parquet_files
from tidemere.sources.json_lines import reading_json_files
from tidemere.storage import Folder
from tidemere.tables.catalog import Catalog, CatalogEntry

_STATE_FOLDER = "_crawls"
_PARQUET_FILE_PATTERN = r"\.parquet\z"
_JSON_FILE_PATTERN = r"\.(json|jsonl|ndjson|txt)(\.(gz|bz2|zst))?\z"
_REPORT_SCHEMA = (
    "table_name string, table_folder string, file_format string, partition_keys string, "
    "n_partitions bigint, n_files bigint, n_columns int, min_similarity double"
)


def crawl_source(
    root: Folder,
    database: str,
    *,
    catalog: Catalog | None = None,
    per_folder: int = FILES_PER_FOLDER,
    table_depth: int | None = None,
) -> DataFrame:
    """Register every table under `root` in `database`, with its folders as partitions.

    `group_folders` groups folders into tables using the columns of up to `per_folder` sampled files each.
    Tables are named after their paths and retain columns from earlier crawls. JSON is parsed strictly (see
    `JsonCrawler`), with the crawler state stored in the database folder. Returns one report row per table.
    """
    spark = root.spark
    catalog = catalog or Catalog(spark)
    files = _list_data_files(root)
    sample = sample_files(files, per_folder)
    folders = group_folders(_describe_folders(files, sample), table_depth)

    tables: dict[tuple[str, str], list[Row]] = defaultdict(list)
    for folder in collect_metadata(folders.drop("columns"), "folders"):
        tables[folder.table_folder, folder.file_format].append(folder)
    format_counts = Counter(table_folder for table_folder, _ in tables)

    def register_table(table: tuple[str, str]) -> tuple:
        (table_folder, file_format), partitions = table, tables[table]
        name = table_folder.strip("/") or root.path.rpartition("/")[2]
        entry = catalog.entry(
            database,
            f"{name}_{file_format}" if format_counts[table_folder] > 1 else name,
        )
        if file_format == "json":
            n_columns = _register_json(entry, root, partitions, sample)
            keys = get_lines_table_entry(entry).partition_columns()
        else:
            n_columns = _register_parquet(entry, root, partitions)
            keys = entry.partition_columns()
        return (
            entry.name,
            table_folder.strip("/"),
            file_format,
            ",".join(keys),
            len(partitions) if keys else 0,
            sum(folder.n_files for folder in partitions),
            n_columns,
            min(folder.similarity for folder in partitions),
        )

    return create_small_df(
        spark, run_in_parallel(spark, register_table, sorted(tables)), _REPORT_SCHEMA
    )


def _list_data_files(root: Folder) -> DataFrame:
    """List all Parquet and JSON files with their `file_path`, `file_format` and root-relative `folder`."""
    path = F.col("file_path")
    files = list_files(root.spark, [root]).select(
        path,
        F.when(path.rlike(_PARQUET_FILE_PATTERN), "parquet")
        .when(path.rlike(_JSON_FILE_PATTERN), "json")
        .alias("file_format"),
        F.substring(parent_folder(), len(root.path) + 1, F.length(path)).alias(
            "folder"
        ),
    )
    return materialize(files.dropna(subset="file_format"), "files")


def _describe_json_files(files: DataFrame) -> DataFrame:
    with reading_json_files(files) as lines:
        keys = lines.select(
            "file_path", F.explode(F.json_object_keys("body")).alias("name")
        )
        return materialize(
            keys.groupBy("file_path").agg(
                F.sort_array(F.collect_set("name")).alias("columns")
            ),
            "json",
        )


def _describe_folders(files: DataFrame, sample: DataFrame) -> DataFrame:
    """Summarize each folder and format: `n_files`, sampled top-level `columns`, and one file per Parquet schema."""
    json_metadata = _describe_json_files(sample.filter("file_format = 'json'"))
    parquet_metadata = describe_parquet_files(sample.filter("file_format = 'parquet'"))
    schema_groups = (
        files.join(
            parquet_metadata.unionByName(json_metadata, allowMissingColumns=True),
            "file_path",
            "left",
        )
        .groupBy("folder", "file_format", "columns", "footer")
        .agg(F.count("*").alias("n_files"), F.min("file_path").alias("file_path"))
    )
    folders = schema_groups.groupBy("folder", "file_format").agg(
        F.sum("n_files").alias("n_files"),
        F.array_distinct(F.flatten(F.collect_list("columns"))).alias("columns"),
        F.collect_list(
            F.when(F.col("footer").isNotNull(), F.struct("footer", "file_path"))
        ).alias("examples"),
    )
    return materialize(folders, "folders")


def _infer_parquet_schema(spark: SparkSession, folders: Sequence[Row]) -> StructType:
    """Merge the sampled schemas. Raise `IncompatibleSchema` rather than register a table Spark cannot fully read."""
    file_by_footer = dict(example for folder in folders for example in folder.examples)
    schemas = {
        file: read_files(spark, [file]).schema
        for file in sorted(file_by_footer.values())
    }
    merged = reduce(merge_schemas, schemas.values())
    if unreadable := [
        file
        for file, schema in schemas.items()
        if not can_read_without_rewrite(schema, merged)
    ]:
        raise IncompatibleSchema(
            f"{unreadable[0]} can't be read as {merged.simpleString()}; load its table instead"
        )
    return merged


def _resolve_locations(
    root: Folder, folders: Sequence[Row]
) -> tuple[Folder, dict[str, str]]:
    """Return the table's root folder and the location of each partition folder."""
    table_folder = folders[0].table_folder
    locations = {
        "table" + row.folder.removeprefix(table_folder): root.path + row.folder
        for row in folders
    }
    return Folder(root.spark, root.path + table_folder), locations


def _register_json(
    entry: CatalogEntry, root: Folder, folders: Sequence[Row], sample: DataFrame
) -> int:
    """Register a JSON table and return the number of top-level fields in the sampled files."""
    table_root, locations = _resolve_locations(root, folders)
    folders_df = create_small_df(
        root.spark,
        [(row.folder, "json") for row in folders],
        "folder string, file_format string",
    )
    crawler = JsonCrawler(
        entry,
        table_root,
        entry.catalog.database_folder(entry.database) / _STATE_FOLDER / entry.name,
    )
    with reading_json_files(
        sample.join(folders_df, folders_df.columns, "left_semi")
    ) as lines:
        return (
            crawler.crawl_lines(lines, locations, keep_folders=False)
            .filter(F.size("path") == 1)
            .count()
        )


def _register_parquet(entry: CatalogEntry, root: Folder, folders: Sequence[Row]) -> int:
    """Register a Parquet table and return the number of columns in the sampled files."""
    table_root, locations = _resolve_locations(root, folders)
    inferred_schema = _infer_parquet_schema(root.spark, folders)
    existing_schema = (
        entry.read().drop(*entry.partition_columns()).schema
        if entry.exists()
        else StructType()
    )
    entry.sync(
        build_folder_layout(
            table_root,
            merge_schemas(existing_schema, inferred_schema),
            locations,
            "parquet",
        )
    )
    return len(inferred_schema)
