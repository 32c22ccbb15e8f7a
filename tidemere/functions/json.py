"""SQL expressions for strict JSON parsing, usable in both DataFrames and catalog views.

Spark's JSON reader is lenient: it coerces numbers to strings, explodes top-level arrays and drops
empty lines. These expressions use the variant type instead, which preserves each value's original type.
"""

from collections.abc import Collection

from tidemere.functions.names import sql_text

# Value kinds that the crawler can infer.
STRUCT = "struct"
ARRAY = "array"
BOOLEAN = "boolean"
STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"

# Column kinds that accept multiple JSON types and store them as strings.
IDENTIFIER, MIXED = "identifier", "mixed"

# Spark type of a parsed JSON object.
JSON_OBJECT_TYPE = "MAP<STRING, VARIANT>"

# Integers wider than 64 bits are parsed as decimals with scale 0.
_INTEGER_TYPE_PATTERN = r"BIGINT|DECIMAL\((19|[23]\d),0\)"

# Maps each column kind to its Spark type and a regex for the variant types it accepts.
_TYPE_MAPPINGS = {
    ARRAY: ("ARRAY<STRING>", "ARRAY"),
    BOOLEAN: ("BOOLEAN", "BOOLEAN"),
    STRING: ("STRING", "STRING"),
    BIGINT: ("BIGINT", _INTEGER_TYPE_PATTERN),
    DOUBLE: ("DOUBLE", "BIGINT|DECIMAL|DOUBLE"),
    IDENTIFIER: ("STRING", f"STRING|{_INTEGER_TYPE_PATTERN}"),
    MIXED: ("STRING", "(?!VOID)"),
}
COLUMN_KINDS = tuple(_TYPE_MAPPINGS)


def parse_with_sentinel(text: str) -> str:
    """Return SQL that parses `[text, xxhash64(text)]`, using the hash as a sentinel.

    The parser stops after the first value and ignores trailing content. The sentinel is the second
    element only if the text contains exactly one JSON value, which `unwrap_parsed_value` verifies.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def unwrap_parsed_value(parsed: str, text: str, target_type: str = "VARIANT") -> str:
    """Return SQL that unwraps a `parse_with_sentinel` result; null unless `text` is exactly one JSON value."""
    sentinel_matches = f"try_variant_get({parsed}, '$[1]', 'BIGINT') = xxhash64({text})"
    return f"CASE WHEN {sentinel_matches} THEN try_variant_get({parsed}, '$[0]', '{target_type}') END"


def object_to_map(value: str) -> str:
    """Return SQL that casts a JSON object to a map keyed by exact field name; null for non-objects."""
    return f"try_cast({value} AS {JSON_OBJECT_TYPE})"


def member(field_map: str, name: str) -> str:
    """Return SQL that looks up a field by its exact name in an `object_to_map` result."""
    return f"{field_map}[{sql_text(name)}]"


def cast_variant(value: str, kind: str) -> str:
    """Return SQL that casts a variant to a column kind; null if it is missing, null or of an incompatible type."""
    spark_type, type_pattern = _TYPE_MAPPINGS[kind]
    return f"CASE WHEN {_has_type(value, type_pattern)} THEN try_cast({value} AS {spark_type}) END"


def is_compatible_kind(kind: str, inferred_kinds: Collection[str]) -> bool:
    """Return whether a column of this kind accepts all the kinds inferred by the crawler."""
    coercible_kinds = {
        DOUBLE: {BIGINT},
        IDENTIFIER: {STRING, BIGINT},
        MIXED: set(inferred_kinds),
    }
    return set(inferred_kinds) <= {kind, *coercible_kinds.get(kind, ())}


def kind_of(value: str) -> str:
    """Return SQL that infers the kind of a variant value; null for JSON null."""
    patterns = {
        STRUCT: "OBJECT",
        **{
            kind: _TYPE_MAPPINGS[kind][1]
            for kind in (ARRAY, BOOLEAN, STRING, BIGINT, DOUBLE)
        },
    }
    when_clauses = " ".join(
        f"WHEN {_has_type(value, pattern)} THEN '{kind}'"
        for kind, pattern in patterns.items()
    )
    return f"CASE {when_clauses} END"


def _has_type(value: str, pattern: str) -> str:
    return f"schema_of_variant({value}) RLIKE {sql_text(f'^({pattern})')}"
