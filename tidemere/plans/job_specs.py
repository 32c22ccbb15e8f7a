"""Single-table job specs, each mapping a raw catalog table to its current-state target table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tidemere.errors import UnusableSetting
from tidemere.functions.envelope import CHANGE_ID
from tidemere.plans.settings import split_column_names
from tidemere.runtime import collect_metadata
from tidemere.tables import TableSpec
from tidemere.tables.catalog import sanitize_identifier

# The layer names as they appear in database names.
RAW_LAYER, PROCESSED_LAYER = "raw", "processed"

# The job metadata columns, in the order of `JobSpec`'s fields.
METADATA_COLUMNS = (
    "job_name",
    "catalog_source_database",
    "catalog_source_table",
    "catalog_source_datasource",
    "primary_key_column",
    "duplicate_ranking_column",
)
KEY_BUCKETS_COLUMN = "key_buckets"


@dataclass(frozen=True)
class JobSpec:
    """Configuration for a single job. See `TableSpec` for options that aren't listed here.

    Attributes:
        primary_key: Comma-separated column names.
        parse_once: Stage the raw table as temporary Parquet before the merge scans it. Intended for
            formats that are expensive to read, such as JSON.
        shares_name: Another job has the same target database and table, so the job name is appended to the catalog name.
        shares_path: Another job has the same `target_path`, so this job writes to its own subdirectory.
    """

    name: str
    source_database: str
    source_table: str
    datasource: str
    primary_key: str
    ranking: str
    tie_break: str = CHANGE_ID
    dropped: tuple[str, ...] = ()
    commit_column: str | None = None
    key_buckets: int | None = None
    parallelism: int | None = None
    parse_once: bool = False
    shares_name: bool = False
    shares_path: bool = False

    @property
    def target_database(self) -> str:
        """The source database name with every 'raw' replaced by 'processed', even inside other words."""
        return self.source_database.replace(RAW_LAYER, PROCESSED_LAYER)

    @property
    def target_path(self) -> str:
        """The table's directory, relative to the target root."""
        return f"{self.datasource}/{self.target_database}/{self.source_table}"

    @property
    def target_entry(self) -> str:
        """The target's name in the catalog, suffixed where it would collide with its source table."""
        name = (
            f"{self.source_table}_{self.name}"
            if self.shares_name
            else self.source_table
        )
        return (
            f"{name}_{PROCESSED_LAYER}"
            if self.target_database == self.source_database
            else name
        )

    def table_spec(self) -> TableSpec:
        """Build the target spec, keeping source columns as is. Raises `UnusableSetting` if a required field is empty."""
        required = (
            "source_database",
            "source_table",
            "datasource",
            "primary_key",
            "ranking",
        )
        if missing := [name for name in required if not getattr(self, name)]:
            raise UnusableSetting(f"job {self.name} lacks {', '.join(missing)}")
        return TableSpec(
            self.target_database,
            (
                f"{self.source_table}/{sanitize_identifier(self.name)}"
                if self.shares_path
                else self.source_table
            ),
            split_column_names(self.primary_key),
            key_buckets=self.key_buckets,
            ranking=self.ranking,
            tie_break=self.tie_break,
            parse_time=False,
            dropped=self.dropped,
            commit_column=self.commit_column,
            parallelism=self.parallelism,
        )


def load_job_specs(metadata_df: DataFrame) -> list[JobSpec]:
    """Load job specs, sorted by name, from a table with `METADATA_COLUMNS` and an optional `KEY_BUCKETS_COLUMN`."""
    buckets_sql = (
        KEY_BUCKETS_COLUMN if KEY_BUCKETS_COLUMN in metadata_df.columns else "NULL"
    )
    rows = collect_metadata(
        metadata_df.selectExpr(*METADATA_COLUMNS, f"CAST({buckets_sql} AS INT)"), "jobs"
    )
    return sorted(
        (JobSpec(*row[:-1], key_buckets=row[-1]) for row in rows),
        key=lambda job: job.name,
    )


def disambiguate_targets(jobs: Iterable[JobSpec]) -> list[JobSpec]:
    """Return the jobs with `shares_name` and `shares_path` set on those whose targets would otherwise collide."""
    job_targets = [
        (job, f"{job.target_database}.{job.source_table}".lower()) for job in jobs
    ]
    name_counts = Counter(name for _, name in job_targets)
    path_counts = Counter(job.target_path for job, _ in job_targets)
    return [
        replace(
            job,
            shares_name=name_counts[name] > 1,
            shares_path=path_counts[job.target_path] > 1,
        )
        for job, name in job_targets
    ]
