"""Deduplicate retries and replays: rows that describe the same change and differ only in delivery metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidemere.functions.envelope import BATCH_NO, CHANGE_ID, DELIVERY_COLUMNS
from tidemere.functions.names import column, columns

FINGERPRINT_BYTES = 32

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def first_copies(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes, keeping the row with the smallest change id. Adds `n_copies` and `last_batch_no`."""
    content_columns = [
        name for name in changes_df.columns if name not in DELIVERY_COLUMNS
    ]
    deduplicated_df = changes_df.groupBy(columns(content_columns)).agg(
        *(F.min_by(name, CHANGE_ID).alias(name) for name in DELIVERY_COLUMNS),
        F.count("*").alias("n_copies"),
        F.max(BATCH_NO).alias("last_batch_no"),
    )
    return deduplicated_df.select(
        *columns(changes_df.columns), "n_copies", "last_batch_no"
    )


def change_fingerprint(changes_df: DataFrame) -> Column:
    """Return a SHA-256 digest shared by all duplicates of a change, to identify it without storing its payload.

    Null columns are excluded, so the digest is stable when a source adds a column.
    """
    content_columns = [
        # Adding zero normalizes -0.0 to 0.0, so these equal values hash the same.
        (
            (column(field.name) + 0.0).alias(field.name)
            if isinstance(field.dataType, (FloatType, DoubleType))
            else column(field.name)
        )
        for field in sorted(changes_df.schema.fields, key=lambda field: field.name)
        if field.name not in DELIVERY_COLUMNS
    ]
    return F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*content_columns),
                {**_MICROSECOND_TIMESTAMP_OPTIONS, "timeZone": "UTC"},
            ),
            8 * FINGERPRINT_BYTES,
        )
    )
