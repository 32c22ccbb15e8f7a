"""Per-table settings, stored as JSON objects with an optional primary key, partition column and bucket count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemere.errors import UnusableSetting
from tidemere.functions import json
from tidemere.runtime import collect_metadata
from tidemere.sources.raw_zone import SourceTable
from tidemere.tables import TableSpec
from tidemere.tables.spec import COPY_ON_WRITE, MERGE_ON_READ

# Setting name prefix (followed by `schema.table`) and JSON field names. All are case-sensitive.
SETTING_PREFIX = "lakehouse-table-"
PRIMARY_KEY_MEMBER = "primaryKey"
PARTITION_KEY_MEMBER = "partitionKey"
KEY_BUCKETS_MEMBER = "keyBuckets"

# Plain-text setting that holds the storage type for all keyed tables.
STORAGE_TYPE_SETTING = "lakehouse-storage-type"


def parse_storage_type(text: str | None) -> str:
    """Parse the storage type, defaulting to copy-on-write unless the value is exactly 'MoR'."""
    return MERGE_ON_READ if text == MERGE_ON_READ else COPY_ON_WRITE


def setting_name() -> Column:
    """Build the setting name for each row's source table."""
    return F.concat(F.lit(SETTING_PREFIX), "schema_name", F.lit("."), "table_name")


def parse_settings(settings: DataFrame) -> DataFrame:
    """Parse `setting_value` into `is_object`, `primary_key`, `partition_key` and `key_buckets` per `setting_name`.

    Only per-table settings are returned. A field with the wrong JSON type is treated as missing.
    """
    value_column = "setting_value"
    fields_expr = json.unwrap_parsed_value(
        json.parse_with_sentinel(value_column), value_column, json.JSON_OBJECT_TYPE
    )
    return (
        settings.filter(F.col("setting_name").startswith(SETTING_PREFIX))
        .selectExpr("setting_name", f"{fields_expr} AS members")
        .selectExpr(
            "setting_name",
            "members IS NOT NULL AS is_object",
            f"{json.cast_variant(json.member('members', PRIMARY_KEY_MEMBER), json.STRING)} AS primary_key",
            f"{json.cast_variant(json.member('members', PARTITION_KEY_MEMBER), json.STRING)} AS partition_key",
            f"{json.cast_variant(json.member('members', KEY_BUCKETS_MEMBER), json.BIGINT)} AS key_buckets",
        )
    )


def split_column_names(names: str) -> tuple[str, ...]:
    """Split a comma-separated string into trimmed, deduplicated column names, preserving order."""
    return tuple(dict.fromkeys(name.strip() for name in names.split(",")))


@dataclass(frozen=True)
class TableSettings:
    """Settings for all tables, loaded once per run."""

    by_name: Mapping[str, Row]
    storage_type: str = COPY_ON_WRITE

    @classmethod
    def load(cls, settings: DataFrame) -> TableSettings:
        """Load settings from a DataFrame with `setting_name` and `setting_value` columns."""
        storage_type_df = settings.filter(
            F.col("setting_name") == STORAGE_TYPE_SETTING
        ).select("setting_name", "setting_value")
        combined_df = parse_settings(settings).unionByName(
            storage_type_df, allowMissingColumns=True
        )
        by_name = {
            row.setting_name: row
            for row in collect_metadata(combined_df, "table settings")
        }
        storage_setting = by_name.pop(STORAGE_TYPE_SETTING, None)
        return cls(
            by_name,
            parse_storage_type(
                storage_setting.setting_value if storage_setting else None
            ),
        )

    def spec(
        self, table: SourceTable, columns: Sequence[str] | None = None
    ) -> TableSpec:
        """Build the target spec for a source table. Tables without a setting are append-only and unpartitioned.

        Raises `UnusableSetting` if the setting is not a JSON object or references a column not in `columns`.
        """
        setting = self.by_name.get(f"{SETTING_PREFIX}{table}")
        if setting is None:
            return TableSpec(*table)
        if not setting.is_object:
            raise UnusableSetting(f"the setting of {table} is no JSON object")
        keys = (
            ()
            if setting.primary_key is None
            else split_column_names(setting.primary_key)
        )
        spec = TableSpec(
            *table, keys, setting.partition_key, key_buckets=setting.key_buckets
        )
        required_columns = (*keys, *spec.partition_columns)
        if missing := [
            name
            for name in required_columns
            if columns is not None and name not in columns
        ]:
            raise UnusableSetting(
                f"the setting of {table} names unknown columns: {', '.join(map(repr, missing))}"
            )
        return spec

    def usable_spec(self, table: SourceTable, columns: Sequence[str]) -> TableSpec:
        """Build the target spec like `spec`, but fall back to the default if the setting is invalid."""
        try:
            return self.spec(table, columns)
        except UnusableSetting:
            return TableSpec(*table)
