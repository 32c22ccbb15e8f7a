"""Query side effects on stored tables that the reference SQL cannot verify."""

from tests.sql_comparison import assert_same_result
from tidemere.queries.film_service import SCHEMAS
from tidemere.queries.json_tables import raw_to_processed_json
from tidemere.queries.merges import ACCOUNT_BUCKETS, merge_key_buckets
from tidemere.queries.merges_sql import ACCOUNTS_AFTER_LATEST_ARRIVAL
from tidemere.runtime import create_small_df


def test_small_batch_leaves_most_buckets_unchanged(spark, data_root):
    accounts_df = merge_key_buckets(spark, str(data_root / "sf0.001"))
    assert_same_result(
        accounts_df.drop("bucket", "bucket_kept"),
        ACCOUNTS_AFTER_LATEST_ARRIVAL,
        data_root / "sf0.001",
    )
    assert (
        ACCOUNT_BUCKETS / 2
        < accounts_df.filter("bucket_kept").select("bucket").distinct().count()
        < ACCOUNT_BUCKETS
    )


def test_processed_table_includes_json_field_present_only_in_last_file(spark, tmp_path):
    payloads = [f'{{"device_id":{device_id}}}' for device_id in range(259)] + [
        '{"device_id":259,"late":true}'
    ]
    lines = [
        (device_id, 0, f"device/{device_id:03d}.json", payload)
        for device_id, payload in enumerate(payloads)
    ]
    create_small_df(spark, lines, SCHEMAS["device_lines"]).write.parquet(
        str(tmp_path / "device_lines.parquet")
    )
    processed_df = spark.read.parquet(
        *raw_to_processed_json(spark, str(tmp_path)).inputFiles()
    )
    assert [row.device_id for row in processed_df.filter("late").collect()] == ["259"]
