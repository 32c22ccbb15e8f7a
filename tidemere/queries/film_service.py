"""The film service dataset: change feeds, a previously loaded table and its reload, raw tables and settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.operators.changes import with_change_time
from tidemere.plans.settings import TableSettings
from tidemere.sources.files import list_files, stream_files
from tidemere.storage import Folder
from tidemere.tables import TableSpec

ENVELOPE_SCHEMA = (
    "change_id bigint, batch_no int, landed_at timestamp_ntz, op string, update_ts_dms string, "
    "schema_name string, table_name string, db string"
)
_ACCOUNT_VALUES_SCHEMA = (
    "market string, tier string, balance_cents bigint, parent_id bigint, email string, "
    "address struct<city string, postcode string>, interests array<string>, remark string"
)
SCHEMAS = {
    "account_changes": f"{ENVELOPE_SCHEMA}, account_id bigint, {_ACCOUNT_VALUES_SCHEMA}",
    "rating_changes": (
        f"{ENVELOPE_SCHEMA}, rating_id bigint, account_id bigint, film_id bigint, rated_year int, stars double, review string"
    ),
    "watchlist_changes": f"{ENVELOPE_SCHEMA}, account_id bigint, list_name string, film_title string, slot int",
    "play_changes": (
        f"{ENVELOPE_SCHEMA}, account_id bigint, film_id bigint, play_date date, seconds_played int, "
        "fee decimal(8,2), bitrate_kbps int"
    ),
    "account_stored": (
        f"account_id bigint, change_id bigint, update_ts_dms timestamp_ntz, schema_name string, {_ACCOUNT_VALUES_SCHEMA}"
    ),
    "account_reload": f"change_id bigint, update_ts_dms string, account_id bigint, {_ACCOUNT_VALUES_SCHEMA}",
    "meter_changes": (
        f"{ENVELOPE_SCHEMA}, meter_id bigint, reading_type string, "
        "reading_int int, reading_bigint bigint, reading_double double, reading_string string"
    ),
    "profile_changes": (
        "change_id bigint, batch_no int, op string, userid string, ts timestamp_ntz, cohort string, "
        "curiosity double, patience double, self_portrait string"
    ),
    "device_lines": "line_id bigint, batch_no int, file_path string, body string",
    "table_settings": "setting_name string, setting_value string",
    "job_specs": (
        "job_name string, duplicate_ranking_column string, primary_key_column string, catalog_source_database string, "
        "catalog_source_table string, catalog_source_datasource string, worker_count int"
    ),
    "catalog_entries": "database_name string, table_name string",
}

ACCOUNT_KEY = ("account_id",)
RATING_KEY = ("rating_id",)
WATCHLIST_KEY = ("account_id", "list_name", "film_title")
KEYED_FEEDS = {
    "account_changes": ACCOUNT_KEY,
    "rating_changes": RATING_KEY,
    "watchlist_changes": WATCHLIST_KEY,
}
FEEDS = (*KEYED_FEEDS, "play_changes")

ACCOUNTS = TableSpec("members", "account", ACCOUNT_KEY)
ACCOUNTS_BY_MARKET = TableSpec("members", "account", ACCOUNT_KEY, partition_by="market")
BUCKETED_ACCOUNTS = TableSpec("members", "account", ACCOUNT_KEY, key_buckets=8)

# Account columns returned by most queries.
ACCOUNT_COLUMNS = (
    "account_id",
    "change_id",
    "update_ts_dms",
    "market",
    "tier",
    "balance_cents",
)


@dataclass(frozen=True)
class FilmServiceDataset:
    """Reader for a directory containing one `<table>.parquet` per entry in `SCHEMAS`."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> Folder:
        return Folder.at(self.spark, f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def timed(self, feed: str) -> DataFrame:
        """Read a change feed and parse its source time as a timestamp."""
        return with_change_time(self.table(feed))

    def feeds(self) -> list[DataFrame]:
        """Read all four change feeds."""
        return [self.table(name) for name in FEEDS]

    def shared_columns(self, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
        """Read the envelope columns and `account_id` from the given feeds in a single scan."""
        paths = [f"{self.folder}/{name}.parquet" for name in feeds]
        return self.spark.read.schema(f"{ENVELOPE_SCHEMA}, account_id bigint").parquet(
            *paths
        )

    def stream_envelopes(self, increments: int) -> DataFrame:
        """Read the envelope columns of all feeds as one file stream, in roughly `increments` micro-batches."""
        total_bytes = (
            list_files(self.spark, map(self.location, FEEDS))
            .agg(F.sum("length"))
            .first()[0]
        )
        feeds_glob = self.location("{" + ",".join(FEEDS) + "}")
        return stream_files(
            feeds_glob, ENVELOPE_SCHEMA, max_bytes=total_bytes // increments + 1
        )

    def settings(self) -> TableSettings:
        return TableSettings.load(self.table("table_settings"))
