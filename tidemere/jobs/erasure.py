"""Data erasure: propagate a set of deleted keys to every table that references them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.errors import LakeError
from tidemere.functions.names import column
from tidemere.runtime import run_in_parallel, materialize, create_small_df
from tidemere.storage import Folder
from tidemere.tables.store import TableStore

_REPORT_SCHEMA = "dataset string, n_erased bigint, n_kept bigint, n_keys bigint"


def erase_keys(
    datasets: Mapping[str, DataFrame], erased_keys: DataFrame, key: str, target: Folder
) -> DataFrame:
    """Write each dataset to `target/<name>`, excluding rows whose `key` is in `erased_keys` (must be distinct).

    The output is read back and verified. Returns the number of erased rows, retained rows and matched
    keys per dataset. The source datasets are not modified; their owner is responsible for deleting them.
    """
    erased_keys = materialize(erased_keys.select(column(key)), "erased")

    def erase_from_dataset(name: str) -> tuple[str, int, int, int]:
        store = TableStore(target / name)
        store.write(
            datasets[name]
            .join(erased_keys, key, "left_anti")
            .select(datasets[name].columns)
        )

        source_keys = datasets[name].select(column(key), F.lit(False).alias("written"))
        counts_by_key = (
            source_keys.union(store.read().select(column(key), F.lit(True)))
            .groupBy(column(key))
            .agg(
                F.count_if(~F.col("written")).alias("had"),
                F.count_if("written").alias("has"),
            )
            .join(erased_keys.withColumn("erased", F.lit(True)), key, "left")
        )
        n_erased, n_kept, n_keys, n_missed = counts_by_key.selectExpr(
            "zeroifnull(sum(had) FILTER (WHERE erased))",
            "zeroifnull(sum(has))",
            "count_if(erased)",
            "zeroifnull(sum(has) FILTER (WHERE erased))",
        ).first()
        if n_missed:
            raise LakeError(f"{n_missed} rows of erased keys remain in {store.folder}")
        return name, n_erased, n_kept, n_keys

    return create_small_df(
        target.spark,
        run_in_parallel(target.spark, erase_from_dataset, datasets),
        _REPORT_SCHEMA,
    )
