from dataclasses import replace

import pytest

from tests.rows import FEED_SCHEMA, Change, change_ids, feed
from tidemere.errors import UnusableSetting
from tidemere.jobs.table_upsert import upsert_table, upsert_tables
from tidemere.plans.job_specs import JobSpec
from tidemere.queries.workspace import InjectedFailure, stop_now
from tidemere.runtime import as_schema

JOB = JobSpec("items", "raw_drawer", "item", "shop", "id", "update_ts_dms")


@pytest.fixture
def deliver(spark, lake, folder):
    for database in ("raw_drawer", "landing"):
        lake.catalog.entry(database, "item").register_folder(
            (folder / "raw").create(), as_schema(FEED_SCHEMA)
        )

    def write_batch(name, *changes):
        feed(spark, list(changes)).write.parquet((folder / "raw" / name).path)

    return write_batch


def test_target_path_replaces_every_raw_substring_in_database_name():
    assert JOB.target_path == "shop/processed_dprocesseder/item"


def test_rejects_job_with_missing_required_settings(lake):
    with pytest.raises(UnusableSetting, match="datasource, ranking"):
        upsert_table(
            replace(JOB, datasource="", ranking=None), lake.root, catalog=lake.catalog
        )


def test_full_read_is_repeatable_and_picks_up_new_files(lake, deliver):
    deliver(
        "first", Change(1, "I", 1, minute=5), Change(2, "I", 2), Change(3, "I", None)
    )
    upsert_table(JOB, lake.root, catalog=lake.catalog)
    deliver("second", Change(4, "U", 1, minute=1), Change(5, "D", 2, minute=1))
    target = upsert_table(JOB, lake.root, catalog=lake.catalog)
    assert change_ids(lake.catalog.entry("processed_dprocesseder", "item").read()) == [
        1
    ]
    assert change_ids(target.rejected.read()) == [3]
    assert target.store.folder == lake.root / JOB.target_path
    assert target.read().schema == as_schema(FEED_SCHEMA)


def test_bookmarked_run_merges_only_new_files(lake, deliver):
    deliver("first", Change(1, "I", 1, minute=5))
    upsert_table(JOB, lake.root, catalog=lake.catalog, bookmark=True)
    deliver("second", Change(2, "U", 1, minute=1))
    with pytest.raises(InjectedFailure):
        upsert_table(
            JOB, lake.root, catalog=lake.catalog, bookmark=True, on_merged=stop_now
        )
    for _ in range(2):
        target = upsert_table(JOB, lake.root, catalog=lake.catalog, bookmark=True)
    assert change_ids(target.read()) == [2] and target.store.head().number == 1


def test_failed_jobs_are_reported_without_blocking_other_jobs(lake, deliver):
    deliver("first", Change(1, "I", 1), Change(2, "U", 1))
    jobs = [
        replace(JOB, name="no table", source_table="gone"),
        replace(JOB, name="no column", ranking="gone"),
        replace(JOB, name="beside its source", source_database="landing"),
    ]
    outcomes = upsert_tables(jobs, lake.root, catalog=lake.catalog)
    assert [outcome.error is None for outcome in outcomes] == [False, False, True]
    assert change_ids(lake.catalog.entry("landing", "item_processed").read()) == [2]
    assert change_ids(lake.catalog.entry("landing", "item").read()) == [1, 2]


def test_jobs_sharing_source_table_get_separate_targets(lake, deliver):
    deliver("first", Change(1, "I", 1), Change(2, "U", 1))
    jobs = [JOB, replace(JOB, name="../all", primary_key="change_id")]
    targets = [
        outcome.target
        for outcome in upsert_tables(jobs, lake.root, catalog=lake.catalog)
    ]
    assert [change_ids(target.read()) for target in targets] == [[2], [1, 2]]
    assert [target.entry.name for target in targets] == ["item_items", "item____all"]
    assert targets[1].store.folder == lake.root / JOB.target_path / "___all"


def test_jobs_with_different_datasources_use_unmodified_target_paths(lake, deliver):
    deliver("first", Change(1, "I", 1))
    outcomes = upsert_tables(
        [JOB, replace(JOB, name="copy", datasource="depot")],
        lake.root,
        catalog=lake.catalog,
    )
    assert all(
        target.store.folder == lake.root / job.target_path
        for job, target, _ in outcomes
    )
    assert [target.entry.name for _, target, _ in outcomes] == [
        "item_items",
        "item_copy",
    ]


def test_rebucketing_existing_target_preserves_bookmark(lake, deliver):
    deliver("first", *(Change(key, "I", key) for key in range(30)))
    for n_buckets, n_commits in ((None, 1), (2, 2), (2, 2), (3, 3), (0, 4)):
        target = upsert_table(
            replace(JOB, key_buckets=n_buckets),
            lake.root,
            catalog=lake.catalog,
            bookmark=True,
        )
        assert change_ids(target.read()) == list(range(30))
        assert (len(target.store.head().parts), target.store.head().number + 1) == (
            n_buckets or 1,
            n_commits,
        )


def test_failed_run_preserves_quarantined_rows(lake, deliver):
    deliver("first", Change(1, "I", 1), Change(2, "I", None))
    target = upsert_table(JOB, lake.root, catalog=lake.catalog)
    with pytest.raises(UnusableSetting):
        upsert_table(replace(JOB, ranking="gone"), lake.root, catalog=lake.catalog)
    assert change_ids(target.rejected.read()) == [2]
