"""Small synthetic CDC feeds for `shop.item`, and pure Python reference implementations of the loaders."""

import random
from collections import Counter
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidemere.operators.changes import with_change_time
from tidemere.runtime import create_small_df

START = datetime(2024, 3, 10)
FEED_SCHEMA = (
    "change_id bigint, batch_no int, op string, update_ts_dms string, id bigint, area string, price bigint, "
    "schema_name string, table_name string, db string"
)
STORED_SCHEMA = "change_id bigint, update_ts_dms timestamp_ntz, id bigint, area string, price bigint"


class Change(NamedTuple):
    change_id: int
    op: str | None
    id: int | None
    minute: int | None = 0
    area: str | None = "north"
    price: int | None = 1
    batch_no: int = 1

    @property
    def time(self) -> datetime | None:
        return None if self.minute is None else START + timedelta(minutes=self.minute)

    @property
    def rank(self) -> tuple:
        return self.minute is not None, self.minute or 0, self.change_id


def feed(
    spark: SparkSession, changes: list[Change], table_name: str = "item"
) -> DataFrame:
    rows = [
        (
            c.change_id,
            c.batch_no,
            c.op,
            str(c.time or "n/a"),
            c.id,
            c.area,
            c.price,
            "shop",
            table_name,
            "main",
        )
        for c in changes
    ]
    return create_small_df(spark, rows, FEED_SCHEMA)


def make_timestamped_feed(spark: SparkSession, changes: list[Change]) -> DataFrame:
    return with_change_time(feed(spark, changes))


def make_stored_df(spark: SparkSession, rows: list[Change]) -> DataFrame:
    return create_small_df(
        spark,
        [(r.change_id, r.time, r.id, r.area, r.price) for r in rows],
        STORED_SCHEMA,
    )


def random_stored_rows(seed: int, keys: int = 12) -> list[Change]:
    choice = random.Random(seed).choice
    return [
        Change(
            9000 + key,
            None,
            key,
            choice([None, 0, 150, 400]),
            choice(["north", "south", None]),
            choice([None, 5, -7]),
            0,
        )
        for key in range(0, keys, 2)
    ]


def random_changes(
    seed: int, count: int = 90, keys: int = 14, batches: tuple[int, ...] = (1, 2, 3)
) -> list[Change]:
    """Generate changes with invalid ops, null keys, unparseable and tied timestamps, and duplicates.

    The keys are skewed: about a third of the changes have key 0.
    """
    rng = random.Random(seed)
    changes = [
        Change(
            change_id,
            rng.choice(["I", "U", "U", "U", "D", "D", None, "d", "D ", ""]),
            rng.choice([0] * (keys // 2) + [*range(keys), None]),
            rng.choice([None, *range(0, 400, 30)]),
            rng.choice(["north", "north", "south", "", None]),
            rng.choice([None, 1, 20, -300]),
            rng.choice(batches),
        )
        for change_id in rng.sample(range(1000), count)
    ]
    return changes + rng.sample(changes, count // 10)


def replay(
    stored: list[Change], changes: list[Change], identity=lambda row: row.id
) -> list[Change]:
    """Apply a batch of changes one at a time, in source timestamp order."""
    rows_by_key = {identity(row): row for row in stored}
    for change in sorted(
        (c for c in changes if c.id is not None), key=lambda c: c.rank
    ):
        if change.op == "D":
            rows_by_key.pop(identity(change), None)
        else:
            rows_by_key[identity(change)] = change
    return list(rows_by_key.values())


def replay_in_two_phases(
    stored: list[Change], changes: list[Change], identity=lambda row: row.id
) -> list[Change]:
    upserted = replay(stored, [c for c in changes if c.op not in (None, "D")], identity)
    return replay(upserted, [c for c in changes if c.op == "D"], identity)


def filter_by_batch(changes: list[Change], *batch_numbers: int) -> list[Change]:
    return [change for change in changes if change.batch_no in batch_numbers]


def change_ids(rows: DataFrame | list[Change]) -> list[int]:
    collected = (
        rows.select("change_id").collect() if isinstance(rows, DataFrame) else rows
    )
    return sorted(row.change_id for row in collected)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())
