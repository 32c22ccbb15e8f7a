"""Replace PII in text with format-preserving pseudonyms, using only built-in Spark functions.

Each value is validated, parsed into symbols, passed through a keyed Feistel permutation and rebuilt.
The mapping is one-to-one and deterministic across documents and runs, and needs no lookup table or
shuffle. Anyone with the key can reverse it.

Pseudonymisation is not anonymisation: value frequencies are preserved. A digest of the key, which is equivalent
to the key, appears as a literal in the query plan, so protect plans and event logs like the key itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.llm.feistel import permute
from tidemere.llm.frames import bind_once, with_struct_fields
from tidemere.llm.private_formats import FORMATS, Format, interleave

_REPLACEMENTS_TYPE = "array<struct<kind string, value string>>"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Replace every valid match of `formats` in the full `text`; matches that fail validation are left unchanged.

    Adds `replacements`: the `kind` and new `value` of each replaced match, in order of appearance.

    Null and empty texts are returned unchanged, with no replacements. Rows are processed independently and only
    `text` is read, so other nulls, ties and duplicate rows have no effect. Empty input produces empty output.
    """
    return with_struct_fields(
        docs, _replace_all(F.col("text"), key, formats, inverse=False)
    )


def restore(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymise` using the same key and formats. `replacements` then holds the original values."""
    return with_struct_fields(
        docs, _replace_all(F.col("text"), key, formats, inverse=True)
    )


def _replace_all(
    text: Column, key: str, formats: Sequence[Format], inverse: bool
) -> Column:
    if not key or not formats:
        raise ValueError("a key and at least one format are needed")
    digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = "(?<![0-9A-Za-z])(?:" + "|".join(fmt.pattern for fmt in formats) + ")"

    def apply_replacements(replacements: Column) -> Column:
        return F.struct(
            interleave(F.split(text, pattern), replacements["value"]).alias("text"),
            F.filter(
                replacements, lambda replacement: replacement["kind"].isNotNull()
            ).alias("replacements"),
        )

    def replace_candidates(candidates: Column) -> Column:
        replacements = F.transform(
            candidates, lambda value: _replace(value, digest, formats, inverse)
        )
        unchanged = F.struct(
            text.alias("text"), F.array().cast(_REPLACEMENTS_TYPE).alias("replacements")
        )
        return F.when(
            F.size(candidates) > 0, bind_once(replacements, apply_replacements)
        ).otherwise(unchanged)

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), replace_candidates)


def _replace(
    value: Column, key: str, formats: Sequence[Format], inverse: bool
) -> Column:
    """Return a candidate's `kind` and new `value`, or a null kind and the original value if it is invalid."""

    def build_replacement(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[Format], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = dispatch_by_format(lambda fmt: F.lit(fmt.kind))
        symbols = dispatch_by_format(lambda fmt: fmt.symbols(value))
        permuted = bind_once(
            dispatch_by_format(lambda fmt: fmt.radices(value)),
            lambda radices: permute(
                symbols, radices, F.concat(F.lit(key), kind), inverse
            ),
        )
        new_value = bind_once(
            permuted,
            lambda new_symbols: dispatch_by_format(
                lambda fmt: fmt.write(value, new_symbols)
            ),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(format_index.isNull(), value).otherwise(new_value).alias("value"),
        )

    matching_indices = (
        F.when(value.rlike(rf"\A(?:{fmt.pattern})\z"), F.when(fmt.is_valid(value), i))
        for i, fmt in enumerate(formats)
    )
    return bind_once(F.coalesce(*matching_indices), build_replacement)
