import json

import pytest

from tests.rows import FEED_SCHEMA, Change, row_multiset, change_ids, feed
from tidemere.cli import main
from tidemere.plans.job_specs import METADATA_COLUMNS
from tidemere.sources.raw_zone import RawZone
from tidemere.tables import Quarantine


@pytest.fixture
def run(lake, capsys):
    def run_cli(command, *flags, **options):
        arguments = [
            part
            for name, value in options.items()
            for part in (f"--{name.replace('_', '-')}", str(value))
        ]
        exit_code = main(
            ["--database-prefix", lake.catalog.prefix, command, *flags, *arguments]
        )
        return exit_code, capsys.readouterr().out.splitlines()

    return run_cli


def test_rejects_missing_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["upsert-table", "--target", "somewhere"])
    assert "--primary-key" in capsys.readouterr().err


@pytest.fixture
def settings(folder):
    setting = {
        "setting_name": "lakehouse-table-shop.item",
        "setting_value": '{"primaryKey": "id"}',
    }
    folder.write_text("settings.json", json.dumps(setting))
    return folder / "settings.json"


def test_load_lake_rejects_missing_raw_folder_but_accepts_empty_one(
    lake, folder, run, settings
):
    assert run(
        "load-lake", raw=folder / "mistyped", curated=lake.root, settings=settings
    ) == (1, [])
    assert run(
        "load-lake",
        raw=(folder / "empty").create(),
        curated=lake.root,
        settings=settings,
    ) == (0, [])


def test_load_then_compact(spark, lake, folder, run, settings):
    path_options = {"curated": lake.root, "settings": settings}
    for change in (Change(1, None, 1), Change(2, "U", 1)):
        RawZone(folder / "raw").land(feed(spark, [change]))
        result = run(
            "load-lake", raw=folder / "raw", storage_type="MoR", **path_options
        )
    assert result == (0, ["shop.item: incremental load, commit 1"])
    assert run("compact", threshold=1, **path_options) == (
        0,
        ["shop.item: folded 1 commits"],
    )
    assert change_ids(lake.catalog.entry("shop", "item_ro").read()) == [2]
    assert run("expired", curated=lake.root) == (0, [])


def test_load_then_reconcile(spark, lake, folder, run, settings):
    path_options = {"curated": lake.root, "settings": settings}
    RawZone(folder / "raw").land(feed(spark, [Change(1, None, 1), Change(2, None, 2)]))
    run("load-lake", raw=folder / "raw", **path_options)
    RawZone(folder / "reload").land(feed(spark, [Change(3, None, 2, price=9)]))
    result = run(
        "reconcile",
        "--complete",
        database="shop",
        table="item",
        folder=folder / "reload",
        **path_options,
    )
    assert result == (0, ["shop.item: 1 x D", "shop.item: 1 x U"])
    assert change_ids(lake.catalog.entry("shop", "item").read()) == [3]


def test_crawl_then_upsert(lake, folder, run):
    # Synthetic telemetry with a truncated last line.
    lines = [
        '{"id":1,"ts":1,"change_id":1}',
        '{"id":1,"ts":2,"change_id":2}',
        '{"id":2,"ts":1,"Op":"D"}',
        '{"id":',
    ]
    (folder / "raw/device/day=1").write_text("a.json", "\n".join(lines))
    table_options = {"database": "iot_raw", "table": "device"}
    assert (
        run(
            "crawl-table",
            folder=folder / "raw/device",
            state=folder / "state",
            **table_options,
        )[0]
        == 0
    )
    assert (
        run(
            "upsert-table",
            target=lake.root,
            datasource="iot",
            primary_key="id",
            ranking="ts",
            **table_options,
        )[0]
        == 0
    )
    assert change_ids(lake.catalog.entry("iot_processed", "device").read()) == [2]

    assert run("crawl-source", folder=folder / "raw", database="all_raw") == (
        0,
        ["device: json, 4 columns, 1 partitions"],
    )
    jobs = [
        ("good", "all_raw", "device", "iot", "id", "ts"),
        ("bad", "all_raw", "gone", "iot", "id", "ts"),
    ]
    folder.write_text(
        "jobs.json",
        "\n".join(json.dumps(dict(zip(METADATA_COLUMNS, job))) for job in jobs),
    )
    exit_code, output_lines = run(
        "upsert-tables", "--bookmark", target=lake.root, jobs=folder / "jobs.json"
    )
    assert exit_code == 1 and output_lines[1] == "good: iot/all_processed/device"
    assert change_ids(lake.catalog.entry("all_processed", "device").read()) == [2]


def test_validate_plan_load_and_restore(spark, lake, folder, run, settings):
    raw_zone = RawZone(folder / "raw")
    raw_zone.land(feed(spark, [Change(1, "I", 1), Change(2, "I", None)]))
    path_options = {"raw": raw_zone.root, "settings": settings}
    for _ in range(2):
        assert run("validate", report=folder / "report", **path_options) == (
            0,
            ["shop.item: 1 x null_key"],
        )
    assert change_ids(Quarantine(folder / "report/shop/item/_rejected").read()) == [2]

    assert run("plan-load", **path_options) == (0, ["shop.item: initial, 2 raw rows"])
    run("load-lake", curated=lake.root, **path_options)
    raw_zone.land(feed(spark, [Change(3, "D", 1)]))
    assert run("plan-load", **path_options) == (
        0,
        ["shop.item: incremental, 3 raw rows"],
    )
    run("load-lake", curated=lake.root, **path_options)

    table_options = {
        "curated": lake.root,
        "settings": settings,
        "database": "shop",
        "table": "item",
    }
    assert run("restore", commit=7, **table_options) == (1, [])
    assert run("restore", commit=0, **table_options) == (0, ["shop.item: commit 2"])
    assert change_ids(lake.catalog.entry("shop", "item").read()) == [1]


def test_stream_merge(spark, lake, folder, run, settings):
    options = {
        "folder": folder / "feed",
        "schema": FEED_SCHEMA,
        "state": folder / "state",
        "settings": settings,
    }
    for name, change in {
        "newer": Change(1, "U", 1, minute=9),
        "late": Change(2, "D", 1),
    }.items():
        feed(spark, [change]).write.parquet((folder / "feed" / name).path)
        assert run("stream-merge", curated=lake.root, **options) == (
            0,
            ["1 increments"],
        )
    assert change_ids(lake.catalog.entry("shop", "item").read()) == [1]


def test_crawl_and_upsert_quarantine_malformed_lines_and_preserve_values_on_schema_change(
    lake, folder, run
):
    # Synthetic telemetry, including an object with trailing garbage and a top-level array.
    malformed_lines = ['{"id":3,"ts":1} junk', '[{"id":4,"ts":1},{"id":5,"ts":1}]']
    lines_by_day = [
        ['{"id":17,"ts":1,"battery":50}', *malformed_lines],
        ['{"id":"17","ts":2,"battery":49.5}', '{"id":"017","ts":1}'],
    ]
    table_options = {"database": "iot_raw", "table": "device"}
    for day, lines in enumerate(lines_by_day):
        (folder / f"raw/day={day}").write_text("a.json", "\n".join(lines))
        assert (
            run(
                "crawl-table",
                folder=folder / "raw",
                state=folder / "state",
                member="ts=bigint",
                **table_options,
            )[0]
            == 0
        )
        assert (
            run(
                "upsert-table",
                target=lake.root,
                datasource="iot",
                primary_key="id",
                ranking="ts",
                **table_options,
            )[0]
            == 0
        )
    stored_df = lake.catalog.entry("iot_processed", "device").read()
    assert row_multiset(stored_df, "id", "battery") == {
        ("17", 49.5): 1,
        ("017", None): 1,
    }
    rejected_df = Quarantine(lake.root / "iot/iot_processed/device/_rejected").read()
    assert row_multiset(rejected_df, "body") == {(line,): 1 for line in malformed_lines}
