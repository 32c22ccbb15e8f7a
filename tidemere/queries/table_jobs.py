"""Run the single-table upsert job from a raw catalog table to the processed layer."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.jobs.table_upsert import upsert_table, upsert_tables
from tidemere.plans.job_specs import JobSpec, load_job_specs
from tidemere.queries.film_service import SCHEMAS
from tidemere.queries.workspace import Workspace, deliveries, union_with_schema
from tidemere.sources.raw_zone import SourceTable

PROFILE_JOB = JobSpec(
    name="profile",
    source_database="viewer_survey_raw",
    source_table="profile_changes",
    datasource="viewer_survey",
    primary_key="userid",
    ranking="ts",
)


def raw_to_processed_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the profile job twice over the full raw table, simulating scheduled runs without a job bookmark.

    The job keeps each user's latest row by `ts`, so the second run changes no values. Returns the processed table.
    """
    workspace = Workspace(spark, sf_dir)
    workspace.raw_table(PROFILE_JOB.source_database, PROFILE_JOB.source_table)
    upsert_table(PROFILE_JOB, workspace.lake.root, catalog=workspace.catalog)
    profiles_table = upsert_table(
        PROFILE_JOB, workspace.lake.root, catalog=workspace.catalog
    )
    return profiles_table.read().select(
        "userid",
        "change_id",
        "op",
        "ts",
        "cohort",
        "curiosity",
        "patience",
        "self_portrait",
    )


def raw_to_processed_bookmarked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the profile job after each of three deliveries, using a job bookmark to read only new files.

    This is cheaper, but a late-arriving row overwrites a newer stored row. Returns the processed table, with the
    `run_no` that wrote each row.
    """
    workspace = Workspace(spark, sf_dir)
    job = replace(PROFILE_JOB, commit_column="commit_no")
    source_table = SourceTable(job.source_database, job.source_table)
    feed_df = workspace.data.table(job.source_table)
    workspace.catalog.entry(*source_table).register_folder(
        workspace.raw.folder(source_table).create(), feed_df.schema
    )

    run_no_by_commit: dict[int, int] = {}
    for run_no in deliveries(
        workspace.raw, [feed_df], last_batches=[8, 16], table=source_table
    ):
        profiles_table = upsert_table(
            job, workspace.lake.root, catalog=workspace.catalog, bookmark=True
        )
        if head := profiles_table.store.head():
            run_no_by_commit.setdefault(head.number, run_no)

    run_no_col = F.lit(list(run_no_by_commit.values()))[F.col("commit_no")]
    return union_with_schema(
        spark,
        (
            [profiles_table.read().withColumn("run_no", run_no_col)]
            if run_no_by_commit
            else []
        ),
        "userid string, run_no int, change_id bigint, op string, ts timestamp_ntz, cohort string, "
        "curiosity double, patience double",
    )


def raw_to_processed_all_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every job in the job metadata, each with its own primary key, ranking column and target.

    A failed job is logged and does not stop the others. Returns the rows stored by the successful jobs,
    with their target database and path.
    """
    workspace = Workspace(spark, sf_dir)
    jobs = load_job_specs(workspace.data.table("job_specs"))
    for database, table in {
        (job.source_database.lower(), job.source_table) for job in jobs
    }:
        if table in SCHEMAS:
            workspace.raw_table(database, table)

    result_dfs = (
        target.read().select(
            F.lit(job.name).alias("job_name"),
            "change_id",
            F.lit(job.target_database).alias("target_database"),
            F.lit(job.target_path).alias("target_path"),
        )
        for job, target, error in upsert_tables(
            jobs, workspace.lake.root, catalog=workspace.catalog
        )
        if error is None and "change_id" in target.read().columns
    )
    return union_with_schema(
        spark,
        result_dfs,
        "job_name string, change_id bigint, target_database string, target_path string",
    )
