from datetime import date
from decimal import Decimal

import pytest

from tidemere.errors import IncompatibleSchema
from tidemere.operators.schema import (
    conform_to_schema,
    merge_schemas,
    can_read_without_rewrite,
    widen_losslessly,
)
from tidemere.runtime import as_schema, create_small_df


def merge_ddl_schemas(existing_ddl, incoming_ddl):
    return merge_schemas(as_schema(existing_ddl), as_schema(incoming_ddl))


def test_schema_merge_adds_nested_columns_and_keeps_existing_ones(spark):
    existing_ddl = (
        "Id int, old string, app struct<version string>, tags array<struct<a int>>"
    )
    incoming_ddl = (
        "tags array<struct<b int>>, id int, app struct<channel string>, new date"
    )
    expected_ddl = "Id int, old string, app struct<version string, channel string>, tags array<struct<a int, b int>>, new date"
    assert merge_ddl_schemas(existing_ddl, incoming_ddl) == as_schema(expected_ddl)


@pytest.mark.parametrize(
    ("known", "delivered", "wider", "value"),
    [
        ("smallint", "bigint", "bigint", 7),
        ("int", "float", "double", 7),
        ("float", "double", "double", 0.5),
        ("bigint", "double", "double", 7),
        ("bigint", "string", "string", 7),
        ("decimal(8,2)", "decimal(6,4)", "decimal(10,4)", Decimal("1.25")),
        ("int", "decimal(4,2)", "decimal(12,2)", 7),
        ("date", "timestamp_ntz", "timestamp_ntz", date(2024, 3, 10)),
        ("array<int>", "array<bigint>", "array<bigint>", [7]),
    ],
)
def test_reading_with_widened_schema_matches_cast(
    spark, folder, known, delivered, wider, value
):
    schema = merge_ddl_schemas(f"v {known}", f"v {delivered}")
    assert (
        schema
        == merge_ddl_schemas(f"v {delivered}", f"v {known}")
        == as_schema(f"v {wider}")
    )
    df = create_small_df(spark, [(value,)], f"v {known}")
    if can_read_without_rewrite(df.schema, schema):
        df.write.parquet(folder.path)
        assert (
            spark.read.schema(schema).parquet(folder.path).collect()
            == conform_to_schema(df, schema).collect()
        )


@pytest.mark.parametrize(
    ("known", "delivered"),
    [
        ("double", "string"),
        ("boolean", "int"),
        ("struct<a int>", "string"),
        ("decimal(38,0)", "decimal(5,2)"),
    ],
)
def test_rejects_lossy_type_change(spark, known, delivered):
    with pytest.raises(IncompatibleSchema, match="outer.v"):
        merge_ddl_schemas(f"outer struct<v {known}>", f"outer struct<v {delivered}>")


@pytest.mark.parametrize(
    ("shape", "wrap"),
    [("{}", lambda v: v), ("array<struct<n {}>>", lambda v: [{"n": 1}, {"n": v}])],
)
def test_bigint_widens_to_double_only_without_precision_loss(spark, shape, wrap):
    widened_schema = as_schema(f"v {shape.format('double')}")
    widen_losslessly(
        create_small_df(
            spark, [(wrap(2**53),), (None,)], f"v {shape.format('bigint')}"
        ),
        widened_schema,
    )
    with pytest.raises(IncompatibleSchema):
        widen_losslessly(
            create_small_df(
                spark, [(wrap(-(2**53) - 1),)], f"v {shape.format('bigint')}"
            ),
            widened_schema,
        )


def test_conform_to_schema_matches_fields_by_name_and_preserves_null_structs(spark):
    df = create_small_df(
        spark,
        [({"b": 2, "a": 1}, "x"), (None, "y")],
        "s struct<b int, a int>, extra string",
    )
    conformed_df = conform_to_schema(
        df, as_schema("s struct<a bigint, b int, c string>, late int")
    )
    assert [tuple(row) for row in conformed_df.collect()] == [
        ((1, 2, None), "x", None),
        (None, "y", None),
    ]
