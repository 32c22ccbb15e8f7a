"""Infer the schema of raw JSON lines, including nested fields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemere.functions import json
from tidemere.functions.names import parent_folder
from tidemere.operators.joins import semi_join
from tidemere.runtime import materialize, union_all

# Maximum number of files that a crawl samples from each folder.
FILES_PER_FOLDER = 249


def sample_files(files: DataFrame, per_folder: int = FILES_PER_FOLDER) -> DataFrame:
    """Return the first `per_folder` files in each folder, ordered by `file_path`. `files` must be distinct.

    Spark applies the limit within each task first, which avoids shuffling every path when there are many small files.
    """
    row_number = F.row_number().over(
        Window.partitionBy(parent_folder()).orderBy("file_path")
    )
    return (
        files.withColumn("_place", row_number)
        .filter(F.col("_place") <= per_folder)
        .drop("_place")
    )


def sample_lines(
    lines: DataFrame, per_folder: int | None = FILES_PER_FOLDER
) -> DataFrame:
    """Return all lines of the sampled files, or of all files if `per_folder` is None."""
    if per_folder is None:
        return lines
    return semi_join(
        lines,
        sample_files(lines.select("file_path").distinct(), per_folder),
        ["file_path"],
    )


def discover_columns(lines: DataFrame) -> DataFrame:
    """Return one row per field that is non-null in at least one JSON object in `lines` (`file_path`, `body`).

    Each row has the field's `path` as a list of names, its observed types (`kinds`), their common
    `column_type`, `nullable` and `n_files`. Nested objects are traversed; arrays aren't.

    Each line is parsed once to get its schema. Lines with the same schema have the same fields, so
    only one example per schema is flattened.
    """
    documents = lines.selectExpr(
        "file_path", "body", f"{json.parse_with_sentinel('body')} AS sealed"
    )
    line_schema = F.expr(
        f"schema_of_variant({json.unwrap_parsed_value('sealed', 'body')})"
    )
    file_schemas = materialize(
        documents.groupBy("file_path", line_schema.alias("shape")).agg(
            F.first("body").alias("example")
        ),
        "shapes",
    ).filter(F.col("shape").startswith("OBJECT"))
    examples = materialize(
        file_schemas.groupBy("shape").agg(F.first("example").alias("example")),
        "examples",
    )
    fields = _members(examples)

    observed_types = F.col("kinds")
    column_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit([json.BIGINT, json.DOUBLE]), json.DOUBLE)
        .otherwise(json.STRING)
    )
    field_types = fields.groupBy("path").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        (F.count("*") < examples.count()).alias("nullable"),
    )
    file_counts = (
        file_schemas.join(fields, "shape")
        .groupBy("path")
        .agg(F.count_distinct("file_path").alias("n_files"))
    )
    field_stats = field_types.join(file_counts, "path", "left")
    return field_stats.select(
        "path", observed_types, column_type.alias("column_type"), "nullable", "n_files"
    )


def _members(examples: DataFrame) -> DataFrame:
    """Flatten the examples breadth-first into the `shape`, `path` and `kind` of every non-null field."""
    objects = examples.selectExpr(
        "shape",
        "CAST(array() AS ARRAY<STRING>) AS path",
        "parse_json(example) AS value",
    )
    fields_by_level = []
    while True:
        exploded = objects.selectExpr(
            "shape", "path", f"explode({json.object_to_map('value')}) AS (name, member)"
        )
        fields = exploded.selectExpr(
            "shape",
            "array_append(path, name) AS path",
            "member AS value",
            f"{json.kind_of('member')} AS kind",
        )
        fields_by_level.append(
            fields.select("shape", "path", "kind").dropna(subset="kind")
        )
        objects = fields.filter(F.col("kind") == json.STRUCT)
        if objects.isEmpty():
            return union_all(fields_by_level)


def extend_columns(
    inventory: DataFrame, discovered: DataFrame, crawl_no: int
) -> DataFrame:
    """Merge a crawl's columns into the inventory from earlier crawls. Columns are never dropped or retyped.

    The inventory has `path`, `column_type`, `first_crawl`, `last_crawl` and `type_conflict`, which
    is set once any crawl infers a type that differs from the original.
    """
    new_entries = discovered.select(
        "path",
        "column_type",
        F.lit(crawl_no).alias("first_crawl"),
        F.lit(crawl_no).alias("last_crawl"),
        F.lit(False).alias("type_conflict"),
    )
    return (
        inventory.unionByName(new_entries)
        .groupBy("path")
        .agg(
            F.min_by("column_type", "first_crawl").alias("column_type"),
            F.min("first_crawl").alias("first_crawl"),
            F.max("last_crawl").alias("last_crawl"),
            (
                F.bool_or("type_conflict")
                | (F.min("column_type") != F.max("column_type"))
            ).alias("type_conflict"),
        )
    )
