"""Schema evolution: columns are added and widened, never removed or narrowed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemere.errors import IncompatibleSchema
from tidemere.functions.names import column

# The integer types from narrowest to widest, with the decimal precision that fits all of their values.
_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 20}
_FLOATS = (FloatType, DoubleType)
_MAX_DECIMAL_DIGITS = 38
MAX_EXACT_IN_DOUBLE = 2**53


def merge_schemas(known: StructType, delivered: StructType) -> StructType:
    """Merge two schemas recursively, widening existing columns where needed and appending new ones.

    Names are matched case-insensitively, as in Spark. Raises `IncompatibleSchema` if a column's
    `known` and `delivered` types have no common wider type.
    """
    return _widen(known.toNullable(), delivered.toNullable(), ())


def _widen(known: DataType, delivered: DataType, path: tuple[str, ...]) -> DataType:
    if known == delivered or isinstance(delivered, NullType):
        return known
    if isinstance(known, NullType):
        return delivered
    type_classes = {type(known), type(delivered)}
    if type_classes == {StructType}:
        fields = _fields_by_lowercase_name(known)
        for lower_name, new_field in _fields_by_lowercase_name(delivered).items():
            old_field = fields.get(lower_name, new_field)
            fields[lower_name] = StructField(
                old_field.name,
                _widen(old_field.dataType, new_field.dataType, (*path, old_field.name)),
            )
        return StructType(list(fields.values()))
    if type_classes == {ArrayType}:
        return ArrayType(_widen(known.elementType, delivered.elementType, path))
    if type_classes == {MapType} and known.keyType == delivered.keyType:
        return MapType(
            known.keyType, _widen(known.valueType, delivered.valueType, path)
        )
    wider_type = _wider_scalar_type(known, delivered)
    if wider_type is None:
        raise IncompatibleSchema(
            f"column {'.'.join(path)} is {known.simpleString()} but was delivered as {delivered.simpleString()}"
        )
    return wider_type


def _wider_scalar_type(first: DataType, second: DataType) -> DataType | None:
    non_integer_types = {type(first), type(second)} - _INTEGER_DIGITS.keys()
    if not non_integer_types:
        return max(
            first, second, key=lambda data_type: _INTEGER_DIGITS[type(data_type)]
        )
    if non_integer_types <= set(_FLOATS):
        return DoubleType()
    if non_integer_types == {StringType}:
        return StringType()
    if non_integer_types == {DateType, TimestampNTZType}:
        return TimestampNTZType()
    if non_integer_types == {DecimalType}:
        integer_digits, scale = map(
            max,
            zip(_integer_digits_and_scale(first), _integer_digits_and_scale(second)),
        )
        return (
            DecimalType(integer_digits + scale, scale)
            if integer_digits + scale <= _MAX_DECIMAL_DIGITS
            else None
        )
    return None


def _integer_digits_and_scale(numeric_type: DataType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point."""
    if isinstance(numeric_type, DecimalType):
        return numeric_type.precision - numeric_type.scale, numeric_type.scale
    return _INTEGER_DIGITS[type(numeric_type)], 0


def can_read_without_rewrite(file_type: DataType, read_type: DataType) -> bool:
    """Return whether Spark can read Parquet data of `file_type` as the wider `read_type` without a rewrite."""
    if file_type == read_type:
        return True
    if isinstance(file_type, StructType):
        read_fields = _fields_by_lowercase_name(read_type)
        return all(
            can_read_without_rewrite(field.dataType, read_fields[lower_name].dataType)
            for lower_name, field in _fields_by_lowercase_name(file_type).items()
        )
    if isinstance(file_type, ArrayType):
        return can_read_without_rewrite(file_type.elementType, read_type.elementType)
    if isinstance(file_type, MapType):
        return can_read_without_rewrite(file_type.valueType, read_type.valueType)
    if isinstance(file_type, LongType):
        return False
    if isinstance(file_type, IntegralType):
        return isinstance(read_type, (IntegralType, DoubleType))
    return isinstance(file_type, (FloatType, DecimalType, DateType))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to a wider schema, adding missing columns as null. Extra columns are preserved."""
    source_fields = _fields_by_lowercase_name(df.schema.toNullable())
    casts = {}
    for lower_name, target_field in _fields_by_lowercase_name(schema).items():
        source_field = source_fields.get(lower_name)
        if source_field is None:
            casts[target_field.name] = F.lit(None).cast(target_field.dataType)
        elif (source_field.name, source_field.dataType) != (
            target_field.name,
            target_field.dataType,
        ):
            casts[target_field.name] = _cast_to_type(
                column(source_field.name), source_field.dataType, target_field.dataType
            )
    return df.withColumns(casts) if casts else df


def _cast_to_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType):
        source_fields = _fields_by_lowercase_name(source_type)
        cast_fields = [
            (
                _cast_to_type(
                    value[source_fields[lower_name].name],
                    source_fields[lower_name].dataType,
                    field.dataType,
                ).alias(field.name)
                if lower_name in source_fields
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for lower_name, field in _fields_by_lowercase_name(target_type).items()
        ]
        return F.when(value.isNotNull(), F.struct(*cast_fields))
    if isinstance(source_type, ArrayType):
        return F.transform(
            value,
            lambda element: _cast_to_type(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, MapType):
        return F.transform_values(
            value,
            lambda _, map_value: _cast_to_type(
                map_value, source_type.valueType, target_type.valueType
            ),
        )
    return value.cast(target_type)


def widen_losslessly(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply `conform_to_schema` before a write. Raises `IncompatibleSchema` if a value would lose precision.

    Only the bigint to double cast depends on the values, so the data is scanned only in that case.
    """
    is_lossy = (
        _loses_precision(F.struct("*"), df.schema, schema)
        if _has_double(schema)
        else None
    )
    if is_lossy is not None and not df.filter(is_lossy).isEmpty():
        raise IncompatibleSchema(
            "a bigint column holds values that a double can't represent exactly"
        )
    return conform_to_schema(df, schema)


def union_widened(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames under their merged schema. Raises `IncompatibleSchema` like `widen_losslessly`."""
    schema = reduce(merge_schemas, (df.schema for df in dfs), StructType())
    return reduce(DataFrame.unionByName, (widen_losslessly(df, schema) for df in dfs))


def _has_double(schema: StructType) -> bool:
    return '"double"' in schema.json()


def _loses_precision(
    value: Column, source_type: DataType, target_type: DataType
) -> Column | None:
    if isinstance(source_type, LongType) and isinstance(target_type, DoubleType):
        return ~value.between(-MAX_EXACT_IN_DOUBLE, MAX_EXACT_IN_DOUBLE)
    if isinstance(source_type, StructType):
        target_fields = _fields_by_lowercase_name(target_type)
        checks = [
            _loses_precision(
                value[field.name], field.dataType, target_fields[lower_name].dataType
            )
            for lower_name, field in _fields_by_lowercase_name(source_type).items()
            if lower_name in target_fields
            and field.dataType != target_fields[lower_name].dataType
        ]
        checks = [check for check in checks if check is not None]
        return reduce(or_, checks) if checks else None
    if isinstance(source_type, MapType):
        return _loses_precision(
            F.map_values(value),
            ArrayType(source_type.valueType),
            ArrayType(target_type.valueType),
        )
    if (
        isinstance(source_type, ArrayType)
        and _loses_precision(value[0], source_type.elementType, target_type.elementType)
        is not None
    ):
        return F.exists(
            value,
            lambda element: _loses_precision(
                element, source_type.elementType, target_type.elementType
            ),
        )
    return None


def _fields_by_lowercase_name(struct: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in struct.fields}
