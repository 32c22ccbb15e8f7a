"""Mix the sources of a corpus to target weights using Pareto order sampling (Rosén 1997).

1. Allocate a word budget across sources by weight. Each source is capped at `max_copies` times its size, and
   any excess is redistributed to the others.
2. Split each sampling rate into integer and fractional parts. At a rate of 1.4, every document gets one guaranteed
   copy, and the remaining 0.4 becomes per-document inclusion probabilities that increase with preference.
3. Rank documents by the odds of a uniform random number divided by the odds of their inclusion probability, and
   take a fixed-size sample of the smallest ranks. Sampling is stratified by power-of-two size class, and rounding
   error is carried from larger classes to smaller ones, so the sampled word count stays close to the target.

Cutoff ranks are found with a histogram, so no source is ever fully sorted or collected into one partition.
Texts aren't shuffled as long as the sampling plan (a few rows per source) is small enough for Spark to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemere.llm.frames import key_values, checkpoint_small_step, checkpoint_step
from tidemere.llm.texts import NOT_SPACE, make_text_udf

_PREFERENCE_MIDPOINT_WORDS = 200


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Build a `MixSpec` weight column from a source-to-weight mapping. The key None matches a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default_weight)))


def round_robin_weights(*weights: float) -> Column:
    """Build a `MixSpec` weight column that assigns `weights` round-robin to sources in code point order, null last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


@dataclass(frozen=True)
class MixSpec:
    """Sampling configuration for a corpus with the columns `doc_id`, `text` and `source`.

    `weight` is computed per source from `source` and `source_size`, such as `col("source_size") ** 0.7`; null and
    negative weights count as 0. `budget` is the output size as a multiple of the corpus size. Sizes are word
    counts, split on ASCII whitespace. `preference` is a per-document expression, such as a quality score, clipped
    to [0, 1] with null treated as 0.5. By default, longer documents are preferred to very short ones.
    """

    weight: Column
    budget: float = 1.0
    max_copies: int = 2
    preference: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be at least 1"
            )


def allocate_copies(docs: DataFrame, spec: MixSpec) -> DataFrame:
    """Return each input row's `doc_id`, `source`, `size` and `copies`, with its source's `source_size` and `target`.

    `extra_chance` is the probability of one more copy beyond the guaranteed ones. The result is deterministic
    regardless of partitioning.

    A null source is treated as a separate source. A text that is null or has no words has size 0 and gets no
    copies; long texts are counted in full. Ids may be null or duplicated. Rows with the same id and text tie in the
    ranking and are sampled or dropped together. Empty input returns an empty result.
    """
    doc_stats = checkpoint_step(
        docs.select("doc_id", *_sampling_columns(spec)), "sizes"
    )
    allocations = _with_copies(doc_stats, _plan(doc_stats, spec))
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "extra_chance", "copies"
    )


def mix_sources(docs: DataFrame, spec: MixSpec) -> DataFrame:
    """Replicate each document by its copy count from `allocate_copies`, adding a 1-based `copy_no`."""
    plan = _plan(checkpoint_step(docs.select(*_sampling_columns(spec)), "sizes"), spec)
    allocations = _with_copies(
        docs.select(F.struct("*").alias("document"), *_sampling_columns(spec)), plan
    )
    copy_no = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no")
    copies = allocations.filter(F.col("copies") > 0).select("document", copy_no)
    return copies.select(
        F.col("document").withField("copy_no", F.col("copy_no")).alias("copy")
    ).select("copy.*")


def _sampling_columns(spec: MixSpec) -> list[Column]:
    count_words = make_text_udf(
        "count_words", lambda texts: pa.array(texts.words(NOT_SPACE).counts), "long"
    )
    preference = F.lit(None).cast("double")
    if spec.preference is not None:
        preference = F.coalesce(
            F.nanvl(spec.preference.cast("double"), preference), F.lit(0.5)
        )
        preference = F.least(F.greatest(preference, F.lit(0.0)), F.lit(1.0))
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(spec.seed), *key_values()), 12)
    return [
        F.col("source"),
        count_words("text").alias("size"),
        preference.alias("given_preference"),
        ((hash_bits + 0.5) / 2.0**52).alias("uniform"),
    ]


def _preference() -> Column:
    return F.coalesce(
        "given_preference", F.col("size") / (F.col("size") + _PREFERENCE_MIDPOINT_WORDS)
    )


def _size_class() -> Column:
    """Return the bit length of `size`, or 0 for a document with no words."""
    return F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)


def _extra_copy_probability(preference: Column, count: Column | int = 1) -> Column:
    """Return the probability of an extra copy, or the sum of `count` probabilities given their summed preferences.

    Each probability lies in [0, 1], and the word-weighted mean over a source equals that source's `fraction`.
    """
    fraction = F.col("fraction")
    return fraction * count + F.least(fraction, 1 - fraction) * (
        preference - F.col("mean_preference") * count
    )


def _pareto_rank() -> Column:
    """Return the Pareto sampling rank, or null if the inclusion probability is 0."""
    uniform = F.col("uniform")
    probability = _extra_copy_probability(_preference())
    return F.try_divide(uniform * (1 - probability), (1 - uniform) * probability)


def _plan(doc_stats: DataFrame, spec: MixSpec) -> DataFrame:
    """Build the sampling plan: one row per source and size class, with its inclusive cutoff in `last_rank`."""
    size, preference = F.col("size"), _preference()
    size_classes = doc_stats.groupBy("source", _size_class().alias("size_class")).agg(
        F.count("*").alias("n_docs"),
        F.sum(size).alias("n_words"),
        F.sum(preference).alias("preference_of_docs"),
        F.sum(preference * size).alias("preference_of_words"),
    )
    sources = size_classes.groupBy("source").agg(
        F.sum("n_words").alias("source_size"),
        F.coalesce(
            F.try_divide(F.sum("preference_of_words"), F.sum("n_words")), F.lit(0.0)
        ).alias("mean_preference"),
        F.sort_array(
            F.collect_list(F.struct(*size_classes.columns[1:])), asc=False
        ).alias("classes"),
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = _with_targets(sources, spec).withColumns(
        {"certain": F.floor(rate).cast("int"), "fraction": rate % 1}
    )
    strata = sources.select("*", F.inline(_sample_sizes(F.col("classes")))).drop(
        "classes"
    )
    strata = strata.withColumnRenamed("source", "of_source").withColumn(
        "stratum", F.monotonically_increasing_id()
    )
    strata = checkpoint_step(strata, "strata")
    return checkpoint_small_step(
        strata.join(_cutoff_ranks(doc_stats, strata), "stratum", "left"), "mix-plan"
    )


def _with_targets(sources: DataFrame, spec: MixSpec) -> DataFrame:
    """Add each source's `target` by water-filling: min(cap, weight * level), at the level that exhausts the budget.

    Sources are ordered by the level at which they reach their cap. Each yields a candidate level by assuming that
    all preceding sources are capped, and the maximum candidate is the correct level.
    """
    cap = F.col("source_size").cast("double") * spec.max_copies
    weight = F.col("weight")
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0.0))

    remaining_words = spec.budget * F.sum("source_size").over(all_rows) - sum_preceding(
        cap
    )
    remaining_weight = F.greatest(
        F.sum(weight).over(all_rows) - sum_preceding(weight), weight
    )
    with_weight = sources.withColumn(
        "weight", F.greatest(spec.weight.cast("double"), F.lit(0.0))
    )
    with_level = with_weight.withColumn(
        "level", F.when(weight > 0, remaining_words / remaining_weight).otherwise(0.0)
    )
    return with_level.withColumn(
        "target", F.least(cap, weight * F.max("level").over(all_rows))
    ).drop("level", "weight")


def _sample_sizes(size_classes: Column) -> Column:
    """Compute each size class's `sample_size`, largest class first, carrying the rounding error in words forward."""

    def allocate_class(acc: Column, stats: Column) -> Column:
        expected_docs = _extra_copy_probability(
            stats["preference_of_docs"], stats["n_docs"]
        )
        expected_words = _extra_copy_probability(
            stats["preference_of_words"], stats["n_words"]
        )
        target_words = acc["owed"] + expected_words
        mean_size = F.coalesce(F.try_divide(expected_words, expected_docs), F.lit(0.0))
        count = F.least(
            F.greatest(F.round(F.try_divide(target_words, mean_size)), F.lit(0)),
            stats["n_docs"],
        ).cast("long")
        allocation = F.struct(
            *(stats[name].alias(name) for name in ("size_class", "n_docs")),
            count.alias("sample_size"),
        )
        return F.struct(
            (target_words - count * mean_size).alias("owed"),
            F.array_append(acc["sized"], allocation).alias("sized"),
        )

    empty_array = F.array().cast(
        "array<struct<size_class int, n_docs long, sample_size long>>"
    )
    return F.aggregate(
        size_classes,
        F.struct(F.lit(0.0).alias("owed"), empty_array.alias("sized")),
        allocate_class,
    )["sized"]


def _with_stratum(doc_stats: DataFrame, strata: DataFrame) -> DataFrame:
    return doc_stats.join(
        strata,
        [
            F.col("source").eqNullSafe(F.col("of_source")),
            _size_class() == F.col("size_class"),
        ],
    )


def _cutoff_ranks(doc_stats: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the `sample_size`-th smallest rank of each stratum.

    Ranks are counted in a histogram of about sqrt(`n_docs`) bins, and only the bin containing the
    cutoff is sorted.
    """
    fraction = F.col("fraction")
    normalized_rank = 1 - 1 / (1 + F.col("rank") * (fraction / (1 - fraction)))
    ranked = _with_stratum(
        doc_stats, strata.filter(F.col("sample_size") > 0)
    ).withColumn("rank", _pareto_rank())
    binned = ranked.filter(F.col("rank").isNotNull()).withColumn(
        "bin", F.floor(normalized_rank * F.sqrt("n_docs"))
    )

    histogram = binned.groupBy("stratum", "sample_size", "bin").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bin")
    ) - F.col("count")
    sampled_bins = histogram.withColumn(
        "needed", F.col("sample_size") - preceding_count
    ).filter(F.col("needed") > 0)
    cutoff_bins = sampled_bins.groupBy("stratum").agg(
        F.max("bin").alias("bin"), F.min("needed").alias("needed")
    )

    row_number = F.row_number().over(
        Window.partitionBy("stratum", "bin").orderBy("rank")
    )
    candidates = (
        binned.select("stratum", "bin", "rank")
        .join(cutoff_bins, ["stratum", "bin"])
        .withColumn("place", row_number)
    )
    return (
        candidates.filter(F.col("place") <= F.col("needed"))
        .groupBy("stratum")
        .agg(F.max("rank").alias("last_rank"))
    )


def _with_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    has_words = F.col("size") > 0
    return _with_stratum(doc_stats, plan).withColumns(
        {
            "extra_chance": F.when(
                has_words, _extra_copy_probability(_preference())
            ).otherwise(0.0),
            "copies": F.when(
                has_words, F.col("certain") + is_sampled.cast("int")
            ).otherwise(0),
        }
    )
