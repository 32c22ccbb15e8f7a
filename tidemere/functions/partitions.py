"""Format partition values as human-readable labels and filesystem-safe folder names."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemere.functions.names import column, quoted, sql_text

# Spark's folder name placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The name of the single partition of an unpartitioned table.
UNPARTITIONED = ""

# Longer values are hashed because file systems limit folder names to 255 bytes.
MAX_UNHASHED_BYTES = 96

_SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_.-]{0,63}\z"
_READABLE_PREFIX_LENGTH = 24


def partition_label(column_name: str | None) -> Column:
    """Return an unescaped `column=value` label; null if there is no partition column or its value is null."""
    if column_name is None:
        return F.lit(None).cast("string")
    return F.concat(F.lit(f"{column_name}="), column(column_name).cast("string"))


def folder_name(column_name: str) -> Column:
    """Encode a column value as a unique folder name that is safe in any file system and catalog.

    Spark's default folder names conflate null and the empty string, and file systems handle case, length
    and non-ASCII characters differently. Safe values are kept as is; others are hex-encoded with a `~`
    prefix. Only values too long to hex-encode are hashed to `prefix~digest`, which can't be decoded.
    """
    return F.expr(folder_name_sql(column_name))


def folder_name_sql(column_name: str) -> str:
    """Return the SQL expression for `folder_name`."""
    text = f"CAST({quoted(column_name)} AS STRING)"
    prefix = f"left(regexp_replace(lower({text}), '[^a-z0-9]+', '_'), {_READABLE_PREFIX_LENGTH})"
    return f"""
        CASE WHEN {text} RLIKE {sql_text(_SAFE_NAME_PATTERN)} THEN {text}
             WHEN octet_length({text}) <= {MAX_UNHASHED_BYTES} THEN concat('~', lower(hex({text})))
             ELSE concat({prefix}, '~', sha1({text})) END
    """


def is_digest(folder: str | None) -> bool:
    """Return whether a `folder_name` value is hashed and therefore can't be decoded."""
    return folder is not None and folder.find("~") > 0


def is_digest_sql(folder_column: str) -> str:
    return f"coalesce(instr({quoted(folder_column)}, '~') > 1, false)"


def decode_folder_name_sql(folder_column: str) -> str:
    """Return SQL that decodes an unhashed `folder_name` value to its original string."""
    folder = quoted(folder_column)
    return f"IF(startswith({folder}, '~'), CAST(unhex(substr({folder}, 2)) AS STRING), {folder})"


class BucketSpec(NamedTuple):
    """Spark bucketing specification: the columns to hash and the number of buckets."""

    columns: tuple[str, ...]
    number: int

    @property
    def column_name(self) -> str:
        """Name of the partition column used to store each bucket in a separate folder."""
        return f"_bucket_of_{self.number}"

    def of_row(self) -> Column:
        """Return the bucket ID that Spark assigns to each row. The hash also depends on the column types."""
        return F.pmod(F.hash(*map(column, self.columns)), F.lit(self.number))

    def of_partition(self, name: str) -> int:
        """Extract the bucket ID from a partition name."""
        return int(parse_partition_name(name)[self.column_name])

    def partitions_in(
        self, bucket_ids: Collection[int], partitions: Iterable[str]
    ) -> set[str]:
        """Return the partitions that belong to the given buckets."""
        return {name for name in partitions if self.of_partition(name) in bucket_ids}


def parse_partition_name(name: str) -> dict[str, str | None]:
    """Parse a partition name such as `day=2024-03-01/load_no=3` into a column-to-value mapping."""
    pairs = (segment.split("=", 1) for segment in name.split("/") if segment)
    return {
        unquote(key): None if value in ("", NULL_PARTITION) else unquote(value)
        for key, value in pairs
    }
