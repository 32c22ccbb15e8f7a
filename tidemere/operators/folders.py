"""Classify a data source's folders as tables or partitions, based on folder names and schema similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Minimum fraction of columns that a folder must share with its siblings to count as a partition.
MIN_SIMILARITY = 0.5

# Trailing path segments that look like partition values: `key=value`, a number or date, or a numbered delivery.
_PARTITION_SUFFIX_PATTERN = r"(/([^/=]+=[^/]*|\d[\d_.:T-]*|delivery-[^/]+))+\z"


def group_folders(
    folders: DataFrame,
    table_depth: int | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `table_folder` and `similarity` to each (`folder`, `file_format`, `columns`) row.

    `folder` is relative to the data source and starts with a slash. Folders named like partition values
    are candidate partitions of their parent; any other folder is a table, even if a sibling has the
    same columns. `table_depth` overrides this heuristic and puts all tables at a fixed depth.

    A candidate becomes a separate table if it doesn't use the most common file format, or if it overlaps
    too little with the core columns (those present in most candidates). Similarity is the overlap
    coefficient, which divides by the smaller set, so adding or dropping columns doesn't split a table.
    """
    if table_depth is None:
        parent = F.regexp_replace("folder", _PARTITION_SUFFIX_PATTERN, "")
    else:
        parent = F.substring_index("folder", "/", table_depth + 1)
    group_keys = ["parent", "file_format"]
    candidates = folders.withColumn("parent", parent)

    folder_counts = (
        candidates.filter(F.size("columns") > 0)
        .groupBy(group_keys)
        .agg(F.count("*").alias("n_folders"))
    )
    dominant_format = F.max_by(
        "file_format", F.struct("n_folders", "file_format")
    ).over(Window.partitionBy("parent"))
    core_columns = (
        candidates.select(*group_keys, F.explode("columns").alias("name"))
        .groupBy(*group_keys, "name")
        .agg(F.count("*").alias("n_having"))
        .join(folder_counts.withColumn("usual_format", dominant_format), group_keys)
        .groupBy(*group_keys, "usual_format")
        .agg(
            F.collect_list(
                F.when(2 * F.col("n_having") > F.col("n_folders"), F.col("name"))
            ).alias("core")
        )
    )
    overlap = F.try_divide(
        F.size(F.array_intersect("columns", "core")),
        F.least(F.size("columns"), F.size("core")),
    )
    scored = candidates.join(core_columns, group_keys, "left").withColumn(
        "similarity",
        F.when(F.size("columns") == 0, 1.0).otherwise(F.zeroifnull(overlap)),
    )
    has_dominant_format = F.coalesce(
        F.col("file_format") == F.col("usual_format"), F.lit(True)
    )
    is_partition = has_dominant_format & (F.col("similarity") >= min_similarity)
    return scored.select(
        *folders.columns,
        F.when(is_partition, F.col("parent"))
        .otherwise(F.col("folder"))
        .alias("table_folder"),
        "similarity"
    )
