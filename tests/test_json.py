"""Tests for strict JSON Lines parsing and schema discovery. Inputs are synthetic and often deliberately malformed."""

import json
from collections import Counter

from tests.rows import row_multiset
from tidemere.functions.json import ARRAY, BIGINT, BOOLEAN, DOUBLE, IDENTIFIER, STRING
from tidemere.operators.discovery import discover_columns, sample_lines
from tidemere.runtime import create_small_df
from tidemere.sources.json_lines import JsonSchema


def lines(spark, *bodies, files=None):
    rows = [
        (line_id, files[line_id] if files else "t/a.json", body)
        for line_id, body in enumerate(bodies)
    ]
    return create_small_df(spark, rows, "line_id int, file_path string, body string")


def read(spark, field_types, *bodies):
    df = JsonSchema.declare(field_types).read(lines(spark, *bodies)).orderBy("line_id")
    return [tuple(row) for row in df.select(*field_types).collect()]


def test_line_must_contain_exactly_one_json_object(spark):
    malformed = [
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},2',
        '{"a":1}]',
        "{'a':1}",
    ]
    df = JsonSchema.declare({"a": BIGINT}).read(
        lines(spark, ' { "a" : 1 } ', "{}", *malformed)
    )
    assert row_multiset(df, "is_malformed", "a") == {
        (False, 1): 1,
        (False, None): 1,
        (True, None): len(malformed),
    }


def test_type_mismatch_nulls_only_the_affected_field(spark):
    field_types = {
        "i": BIGINT,
        "d": DOUBLE,
        "s": STRING,
        "b": BOOLEAN,
        "l": ARRAY,
        "k": IDENTIFIER,
        "o.n": BIGINT,
    }
    values = ["7", "7.0", "7e0", '"7"', "true", "[1,null]", '{"n":7}', "null"]
    assert read(
        spark,
        field_types,
        *("{" + ",".join(f'"{name}":{v}' for name in "idsblko") + "}" for v in values),
    ) == [
        (7, 7.0, None, None, None, "7", None),
        (None, 7.0, None, None, None, None, None),
        (None, 7.0, None, None, None, None, None),
        (None, None, "7", None, None, "7", None),
        (None, None, None, True, None, None, None),
        (None, None, None, None, ["1", None], None, None),
        (None, None, None, None, None, None, 7),
        (None,) * 7,
    ]


def test_identifiers_preserve_exact_text(spark):
    bodies = [
        '{"k":17}',
        '{"k":"017"}',
        '{"k":100000000000000000000}',
        '{"\\u006b":"a\\"\\u00e9"}',
        '{"K":1}',
    ]
    assert read(spark, {"k": IDENTIFIER}, *bodies) == [
        ("17",),
        ("017",),
        ("1" + "0" * 20,),
        ('a"é',),
        (None,),
    ]


def test_special_and_conflicting_field_names_map_to_distinct_columns(spark, lake):
    record = {
        "op": 1,
        "Op": "D",
        "body": 2,
        "": 3,
        "it's `x`": 4,
        "a.b": 5,
        "empty": {},
    }
    raw_df = lines(spark, json.dumps(record))
    schema = JsonSchema.declare({"Op": STRING}).extended(discover_columns(raw_df))
    stored = lake.save("raw", "odd", schema.read(raw_df)).first().asDict()
    assert [
        stored[name] for name in ("op_", "Op", "body_", "_", "it's `x`", "a.b")
    ] == [1, "D", 2, 3, 4, 5]


def test_optional_fields_appear_after_discovery_with_declared_type(spark):
    schema = JsonSchema.declare({"id": BIGINT}, optional={"app.version": STRING})
    schema = schema.extended(
        discover_columns(lines(spark, '{"n":1,"x":1}', '{"x":"a"}'))
    )
    assert "app" not in schema.read(lines(spark)).columns
    new_lines_df = lines(
        spark, '{"n":1.5,"app":"beta","x":2}', '{"app":{"version":"4"}}'
    )
    df = schema.extended(discover_columns(new_lines_df)).read(new_lines_df)
    assert row_multiset(df, "n", "app.version", "x") == {
        (1.5, None, "2"): 1,
        (None, "4", None): 1,
    }


def test_incompatible_values_are_rescued_to_separate_column(spark):
    schema = JsonSchema().extended(
        discover_columns(lines(spark, '{"n":1,"app":{"v":"4"}}'))
    )
    new_lines_df = lines(
        spark, '{"n":"full","app":{"v":4}}', '{"n":2.5,"app":[1]}', '{"n":null}'
    )
    df = (
        schema.extended(discover_columns(new_lines_df))
        .read(new_lines_df)
        .orderBy("line_id")
    )
    assert [tuple(row) for row in df.select("n", "_refused_values").collect()] == [
        (None, {"n": '"full"', "app.v": "4"}),
        (2.5, {"app": "[1]"}),
        (None, {}),
    ]


def test_discovery_infers_nested_fields_and_resolves_mixed_types(spark):
    bodies = [
        '{"n":1,"m":1,"deep":{"er":{"est":{"x":true}}},"l":[{"hidden":1}],"never":null}',
        '{"m":{"in":1e3},"n":2.0}',
        '{"n":3,"N":"x"}',
        '{"cut":',
    ]
    columns = discover_columns(
        lines(spark, *bodies, files=["a", "a", "b", "c"])
    ).collect()
    assert {
        ".".join(row.path): (row.column_type, row.nullable, row.n_files)
        for row in columns
    } == {
        "n": ("double", False, 2),
        "N": ("string", True, 1),
        "m": ("string", True, 1),
        "m.in": ("double", True, 1),
        "l": ("array", True, 1),
        "deep": ("struct", True, 1),
        "deep.er": ("struct", True, 1),
        "deep.er.est": ("struct", True, 1),
        "deep.er.est.x": ("boolean", True, 1),
    }


def test_sampling_returns_all_lines_from_first_files_per_folder(spark):
    files = ["t/b", "t/a", "t/a", "t/C", "t/sub/z", "top"]
    sampled_df = sample_lines(
        lines(spark, *["{}"] * len(files), files=files), per_folder=2
    )
    assert row_multiset(sampled_df, "file_path") == Counter(
        (name,) for name in files if name != "t/b"
    )
