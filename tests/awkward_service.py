"""Generate small synthetic film service tables covering the edge cases allowed in the real data."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidemere.plans.settings import SETTING_PREFIX
from tidemere.queries.film_service import SCHEMAS
from tidemere.runtime import as_schema

ALL_BATCH_NUMBERS = (0, *range(1, 14), 15, 16, 18, 19, 21, 22, 23, 24, 40, 2**31 - 1)

_START = datetime(2024, 2, 28)
_ACCOUNT_IDS = [*range(-3, 40), 2**63 - 1, -(2**63)]
_OPS = ["I", "I", "U", "U", "U", "D", "D", None, "d", "D ", ""]
_TIMES = [
    *(
        _START + timedelta(hours=7 * step, microseconds=step % 3 * 500)
        for step in range(40)
    ),
    datetime(2024, 3, 10, 2, 30),
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]
_UNPARSEABLE_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "2024-03-01 25:00:00",
    "0000-00-00 00:00:00",
]
_MARKETS = ["north"] * 12 + [
    None,
    "",
    " ",
    "North",
    "north ",
    "a/b",
    "a=b",
    "%2F",
    "..",
    "{*}",
    "霧野",
    "a\nb",
    "x" * 300,
]
_MARKETS += [
    "__HIVE_DEFAULT_PARTITION__",
    "null",
    "1",
    "01",
    "1.0",
    "1e5",
    "2024-01-01",
    "it's",
]
_TEXTS = [
    None,
    "",
    "null",
    "a",
    "A",
    "a ",
    "a,b",
    "b",
    "café",
    "café",
    "\U0001f3ac",
    "Ａ",
]
_NUMBERS = [None, 0.5, 4.0, 0.0, float("nan"), float("inf")]
_DATES = [
    None,
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(1, 1, 1),
    date(1582, 10, 10),
    date(9999, 12, 31),
]

_JSON_VALUES = [None, 7, -1.5, "7", "", True, [], [1, None], {}, {"inner": 1}]
_JSON_FIELD_VALUES = {
    "device_id": [17, "17", "017", 0, -4, "x y", *range(20, 35)],
    "ts": [5, 6, 7, -1, 2**63 - 1],
    "Op": ["I", "U", "U", "D", "d"],
    "op": ["D"],
    "model": ['zoë "4"', "m"],
    "battery": [49, 15.75, 1e-7],
    "pairing_word": ["word"],
    "codecs": [["a", "b"], [[1], {"deep": 1}]],
    "app": [{"version": "4.1"}, {"version": 4, "channel": "beta"}, {"Version": "9"}],
    "screen": [
        {"width": 640, "glow": {"enabled": True}},
        {"width": 6.5, "glow": "on"},
        {"glow": {"enabled": 1}},
    ],
}
_MALFORMED_JSON_LINES = [
    "",
    "null",
    "7",
    '[{"device_id":1}]',
    '{"device_id":1',
    '{"device_id":1} x',
    '{"ts":1}{"ts":2}',
]

_INTS = [("int", value) for value in (None, 0, 2**31 - 1, -(2**31))]
_EXACT_BIGINTS = [("bigint", value) for value in (None, 7, 2**53, -(2**53))]
_HUGE_BIGINTS = [("bigint", value) for value in (2**53 + 1, -(2**63))]
_DOUBLES = [("double", value) for value in _NUMBERS]
_STRINGS = [("string", value) for value in (None, "", "07")]
_READINGS = {
    "steady": (_INTS, _INTS),
    "growing": (_INTS, _INTS + _HUGE_BIGINTS),
    "to_fractions": (_INTS + _EXACT_BIGINTS, _DOUBLES),
    "from_fractions": (_DOUBLES, _EXACT_BIGINTS),
    "too_large_before": (_HUGE_BIGINTS, _DOUBLES),
    "too_large_after": (_DOUBLES, _HUGE_BIGINTS),
    "to_text": (_HUGE_BIGINTS, _STRINGS),
    "from_text": (_STRINGS, _DOUBLES),
    "muddled_at_first": (_DOUBLES + _STRINGS, _INTS),
    "muddled": (_DOUBLES + _STRINGS, _DOUBLES + _HUGE_BIGINTS),
}

_SETTINGS = {
    "members.account": {"primaryKey": "account_id", "partitionKey": "market"},
    "members.watchlist": {
        "primaryKey": "account_id,list_name,film_title",
        "partitionKey": "list_name",
    },
    "reviews_east.rating": {"primaryKey": "rating_id", "team": "reviews"},
    "reviews_west.rating": {"primaryKey": "rating_id", "partitionKey": "rated_year"},
    "player.play": {"partitionKey": "play_date"},
    "player.preview": {"primarykey": "film_id"},
    "Partner.Play": {"primaryKey": "account_id"},
    "_shop._order": {"primaryKey": "film_id", "partitionKey": "play_date"},
}
_JOBS = [
    (
        "profile",
        "ts",
        "userid",
        "viewer_survey_raw",
        "profile_changes",
        "viewer_survey",
        2,
    ),
    (
        "profile by cohort",
        "self_portrait",
        "cohort",
        "viewer_survey_raw",
        "profile_changes",
        "viewer_survey",
        None,
    ),
    (
        "rating",
        "update_ts_dms",
        "schema_name,rating_id",
        "raw_drawer",
        "rating_changes",
        "reviews",
        6,
    ),
    ("account", "change_id", "account_id", "members", "account_changes", "members", 1),
    ("no such table", "ts", "userid", "viewer_survey_raw", "gone", "viewer_survey", 1),
    (
        "no such column",
        "gone",
        "account_id",
        "lists_raw",
        "watchlist_changes",
        "lists",
        1,
    ),
]
_CATALOG = [
    ("members", "account"),
    ("members", "watchlist_ro"),
    ("reviews_east", "rating_rt"),
    ("Player", "play"),
]


def write_edge_case_dataset(
    folder: Path, seed: int, rows: int, batches: tuple[int, ...] = ALL_BATCH_NUMBERS
) -> Path:
    """Write all tables as Parquet, with about `rows` rows per change feed, skewed so one account has a third."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_account_id() -> int | None:
        return choice([7] * 24 + [None] * 3 + _ACCOUNT_IDS)

    def make_account_values() -> tuple:
        address = choice([None, {"city": choice(_TEXTS), "postcode": None}])
        balance = choice([None, -5, 300, 2**40])
        market = choice(_MARKETS)
        tier = choice(_TEXTS)
        parent_id = choice([None, 99, *_ACCOUNT_IDS])
        return (
            market,
            tier,
            balance,
            parent_id,
            "e",
            address,
            choice([None, [], [None]]),
            None,
        )

    def add_duplicates(table_rows: list[tuple]) -> list[tuple]:
        return rng.sample(table_rows, len(table_rows) // 8) + table_rows

    def make_feed(
        table_names: list[str], make_payload, first_batch: int = 0
    ) -> list[tuple]:
        batch_numbers = [batch for batch in batches if batch >= first_batch]
        events = [
            (
                choice(_OPS),
                choice([*map(str, _TIMES), *_UNPARSEABLE_TIMES]),
                *choice(table_names).split("."),
                "main",
                *make_payload(),
            )
            for _ in range(rows if batch_numbers else 0)
        ]
        with_replays = add_duplicates(events)
        change_ids = rng.sample(range(-500, 10**6), len(with_replays))
        arrival_times = (
            _START + timedelta(minutes=rng.randrange(16_000)) for _ in change_ids
        )
        return add_duplicates(
            [
                (id_, choice(batch_numbers), ts, *event)
                for id_, ts, event in zip(change_ids, arrival_times, with_replays)
            ]
        )

    def make_device_line() -> str:
        if rng.random() < 0.08:
            return choice(_MALFORMED_JSON_LINES)
        fields = rng.sample(
            sorted(_JSON_FIELD_VALUES), rng.randint(6, len(_JSON_FIELD_VALUES))
        )
        return json.dumps(
            {
                field: choice(
                    _JSON_VALUES if rng.random() < 0.15 else _JSON_FIELD_VALUES[field]
                )
                for field in fields
            }
        )

    def make_rating() -> tuple:
        rated_year = choice([None, 2024, -1, 2**31 - 1])
        return (
            choice([None, *range(30)]),
            make_account_id(),
            choice([None, 1, 2]),
            rated_year,
            choice(_NUMBERS),
            choice(_TEXTS),
        )

    def make_play() -> tuple:
        seconds = choice([None, -1, 2**31 - 1])
        fee = choice([None, Decimal("1.50")])
        return (
            make_account_id(),
            choice([None, 1, 2]),
            choice(_DATES),
            seconds,
            fee,
            choice([None, 800]),
        )

    def make_profile_change(change_id: int) -> tuple:
        scores = choice(_NUMBERS[:4]), choice(_NUMBERS[:4])
        batch = choice(batches)
        op = choice(_OPS)
        user_id = choice(_TEXTS)
        ts = choice([None, *_TIMES])
        return (
            change_id,
            batch,
            op,
            user_id,
            ts,
            choice(_TEXTS),
            *scores,
            choice(_TEXTS),
        )

    def make_reload_row(change_id: int) -> tuple:
        return (
            change_id,
            choice([*map(str, _TIMES), *_UNPARSEABLE_TIMES]),
            make_account_id(),
            *make_account_values(),
        )

    def make_meter_changes() -> list[tuple]:
        """Simulate schema drift: each table's early and late batches use separate pools of types and values."""
        table_names = [f"depot.{name}" for name in _READINGS]
        changes = make_feed(table_names, lambda: (choice([None, *range(5)]),))
        readings = {row[0]: choice(_READINGS[row[6]][row[1] > 12]) for row in changes}
        placeholders = {"int": 1, "bigint": 2**62, "double": 0.25, "string": "x"}
        return [
            (
                *row,
                readings[row[0]][0],
                *(placeholders | dict([readings[row[0]]])).values(),
            )
            for row in changes
        ]

    play_tables = [
        "player.play",
        "player.preview",
        "partner.play",
        "_shop._order",
        "select.from",
        "default.t1",
    ]
    stored_ids = rng.sample(_ACCOUNT_IDS, min(rows, 30))
    tables = {
        "account_changes": make_feed(
            ["members.account"],
            lambda: (make_account_id(), *make_account_values()),
            first_batch=1,
        ),
        "rating_changes": make_feed(
            ["reviews_east.rating", "reviews_west.rating"], make_rating
        ),
        "watchlist_changes": make_feed(
            ["members.watchlist"],
            lambda: (make_account_id(), choice(_TEXTS[:7]), choice(_TEXTS), 1),
        ),
        "play_changes": make_feed(play_tables, make_play),
        "account_stored": [
            (
                account_id,
                2 * 10**6 + i,
                choice([None, *_TIMES]),
                "members",
                *make_account_values(),
            )
            for i, account_id in enumerate(stored_ids)
        ],
        "profile_changes": add_duplicates(
            [
                make_profile_change(change_id)
                for change_id in rng.sample(range(10**6), rows // 3)
            ]
        ),
        "device_lines": [
            (
                line_id,
                choice(batches),
                f"telemetry/device/landed_on=2024-03-0{choice('123')}/{choice('aBc')}.json",
                make_device_line(),
            )
            for line_id in rng.sample(range(10**6), rows)
        ],
        "account_reload": add_duplicates(
            [
                make_reload_row(change_id)
                for change_id in rng.sample(range(10**6), rows // 6)
            ]
        ),
        "meter_changes": make_meter_changes(),
        "table_settings": [
            (SETTING_PREFIX + table, json.dumps(setting))
            for table, setting in _SETTINGS.items()
        ],
        "job_specs": _JOBS,
        "catalog_entries": _CATALOG,
    }
    for name, table_rows in tables.items():
        schema = to_arrow_schema(as_schema(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return folder
