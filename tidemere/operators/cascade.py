"""Detect cascading deletes that a source applied but didn't log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.functions.names import column
from tidemere.operators.joins import join_on
from tidemere.runtime import materialize, union_all


def find_descendants_of_deleted(
    live_rows: DataFrame, deleted_rows: DataFrame, key_col: str, parent_col: str
) -> DataFrame:
    """Return `key_col`, `deleted_ancestor_id` and `depth` for each live row that has a deleted ancestor.

    Uses pointer jumping: each iteration doubles the path length, so depth d takes about log2(d) iterations.
    The join drops paths that end at a root or an unknown parent. Cycles never resolve, but can't cause an
    infinite loop: a descendant at any depth implies descendants at all smaller depths, so the loop stops
    at the first iteration that resolves nothing. Each iteration is materialized to shared storage.
    """
    deleted_ancestors = deleted_rows.select(
        column(key_col).alias("ancestor"), F.lit(True).alias("gone")
    )
    edges = live_rows.select(
        column(key_col).alias("node"), column(parent_col).alias("ancestor")
    ).dropna()
    paths = join_on(edges, deleted_ancestors, ["ancestor"], "left").select(
        "node",
        "ancestor",
        F.lit(1).cast("bigint").alias("depth"),
        F.col("gone").isNotNull().alias("resolved"),
    )

    resolved_dfs = []
    while True:
        paths = materialize(paths, "cascade")
        resolved_dfs.append(paths.filter("resolved"))
        if resolved_dfs[-1].isEmpty():
            break
        unresolved = paths.filter(~F.col("resolved"))
        next_hops = union_all([unresolved, *resolved_dfs]).toDF(
            "ancestor", "next_ancestor", "next_depth", "next_resolved"
        )
        paths = unresolved.join(next_hops, "ancestor").select(
            "node",
            F.col("next_ancestor").alias("ancestor"),
            (F.col("depth") + F.col("next_depth")).alias("depth"),
            F.col("next_resolved").alias("resolved"),
        )
    return union_all(resolved_dfs).select(
        F.col("node").alias(key_col),
        F.col("ancestor").alias("deleted_ancestor_id"),
        F.col("depth").cast("int"),
    )
