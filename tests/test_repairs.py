from collections import Counter

from pyspark.sql import functions as F

from tests.rows import Change, row_multiset, feed
from tidemere.jobs.erasure import erase_keys
from tidemere.operators.cascade import find_descendants_of_deleted
from tidemere.operators.replays import change_fingerprint, first_copies
from tidemere.runtime import create_small_df
from tidemere.tables.store import TableStore


def cascade(spark, parent_by_id, deleted_ids):
    live_df = create_small_df(
        spark, list(parent_by_id.items()), "id bigint, parent bigint"
    )
    deleted_df = create_small_df(spark, [(key,) for key in deleted_ids], "id bigint")
    return row_multiset(
        find_descendants_of_deleted(live_df, deleted_df, "id", "parent")
    )


def test_cascade_follows_long_chains_and_ignores_cycles_roots_and_unknown_parents(
    spark,
):
    chain = {key: key - 1 for key in range(1, 71)}
    siblings = dict.fromkeys(range(100, 140), 3)
    unaffected = {
        200: 201,
        201: 202,
        202: 200,
        203: 200,
        204: 204,
        205: None,
        206: 205,
        207: 999,
    }
    expected = Counter(
        [*((key, 0, key) for key in chain), *((key, 0, 4) for key in siblings)]
    )
    assert cascade(spark, chain | siblings | unaffected, [0, 500]) == expected


def test_cascade_without_deletes_returns_no_rows(spark):
    assert cascade(spark, {1: 2, 2: 1}, []) == {}


def test_erasure_removes_all_matching_rows_and_keeps_null_keys(spark, folder):
    def make_keys_df(*values):
        return create_small_df(spark, [(value,) for value in values], "id bigint")

    report_df = erase_keys(
        {"sales": make_keys_df(1, 1, 2, 3, None), "empty": make_keys_df()},
        make_keys_df(1, 2, 9),
        "id",
        folder,
    )
    assert row_multiset(report_df) == {("sales", 3, 2, 2): 1, ("empty", 0, 0, 0): 1}
    assert row_multiset(TableStore(folder / "sales").read()) == {(3,): 1, (None,): 1}


def test_deduplication_ignores_ingestion_metadata(spark):
    original = Change(5, "I", None, None, None, batch_no=3)
    changes = [
        original,
        original,
        original._replace(change_id=9, batch_no=1),
        original._replace(change_id=2, area=""),
    ]
    deduped_df = first_copies(feed(spark, changes).withColumn("landed_at", F.lit(0)))
    assert row_multiset(
        deduped_df, "change_id", "batch_no", "n_copies", "last_batch_no"
    ) == {(5, 3, 3, 3): 1, (2, 3, 1, 3): 1}


def test_fingerprint_distinguishes_similar_values_and_normalizes_negative_zero(spark):
    rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("a", "null", 0.0),
        ("a", None, float("nan")),
        ("a", None, -0.0),
    ]
    changes_df = create_small_df(spark, rows, "x string, y string, z double")
    fingerprints = [
        bytes(row[0])
        for row in changes_df.select(change_fingerprint(changes_df)).collect()
    ]
    assert len(set(fingerprints)) == 5 and fingerprints[0] == fingerprints[-1]
