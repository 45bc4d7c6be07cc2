"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

A source's target is met by full passes over it, plus one partial pass that samples the documents
whose hash is below a threshold. To find the threshold, word counts are aggregated by source and
hash bucket, and only the bucket where the running total crosses the target is subdivided. All
budgets use the same hash, so the mix for a smaller budget is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripmart.llm.text import null_to_empty, words
from tripmart.operators.numbering import freeze_order, number_rows
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan built by ``plan_mix``. ``thresholds`` has one row per source and budget."""

    thresholds: DataFrame
    measured: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def shares(self, budget: float) -> DataFrame:
        """Return each document's ``size``, source size and target, and sampled words (``taken``)."""
        return self._with_copies(self.measured, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the rows of ``docs``, each repeated as many times as the mix samples it."""
        hashed_docs = docs.select(
            struct("*").alias("doc"), _source_key(), _sample_hash(self.seed)
        )
        with_copies = self._with_copies(hashed_docs, budget)
        return with_copies.select(
            inline(array_repeat("doc", col("copies").cast("int")))
        )

    def _with_copies(self, hashed_docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for {self.budgets}, not for {budget}"
            )
        thresholds = self.thresholds.filter(col("budget") == budget)
        extra_copy = (col("draw") < col("threshold")).cast("long")
        joined = join_lookup(hashed_docs, thresholds, ["key"])
        return joined.withColumn("copies", col("passes") + extra_copy)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a multiple of the corpus word count, across the ``source`` values.

    ``weights`` gives a ``weight`` per ``source``. Null is treated as a regular source, and sources
    without a positive weight get nothing. Targets are capped at ``max_repeats`` times the source's
    size. The excess is redistributed by weight, or left unallocated once all sources are capped.

    Documents are never split, so each source ends up within half a document of its target. Rows
    with the same id and text are sampled together and count as one document for this bound.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "Give at least one budget, none negative, and allow at least one pass"
        )
    word_count = F.size(words("text")).cast("long").alias("size")
    doc_stats = materialize(
        docs.select("doc_id", _source_key(), word_count, _sample_hash(seed))
    )

    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_stats.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    budgets = tuple(sorted(set(map(float, budgets))))
    targets = reduce(
        DataFrame.union,
        (_compute_word_targets(sources, b, max_repeats) for b in budgets),
    )
    thresholds = targets.join(
        _compute_sampling_thresholds(doc_stats, targets), ["key", "budget"], "left"
    ).selectExpr(
        "* EXCEPT (threshold)",
        "coalesce(threshold, 0) AS threshold",
        "substring(nullif(key, ''), 2) AS source",
    )
    return MixPlan(materialize(thresholds), doc_stats, budgets, seed)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to the sources, sorted by code point, null last."""
    sources = docs.select(isnull("source").alias("missing"), "source").distinct()
    ranked_sources = number_rows(freeze_order(sources, "missing", "source"), "place")
    weight = array(*map(lit, pattern))[((col("place") - 1) % len(pattern)).cast("int")]
    return ranked_sources.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return null_to_empty(concat(lit("="), col("source").cast("string"))).alias("key")


def _sample_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), "doc_id", null_to_empty("text"))
    return shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _compute_word_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources use up the budget."""
    size = col("source_size")
    weight = col("weight")
    cap = size * max_repeats
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            break
        rate = next_rate
    target = least(weight * rate, cap.cast("double"))
    passes = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.select(
        "key",
        lit(budget).alias("budget"),
        size,
        target.alias("target"),
        passes.alias("passes"),
    )


def _compute_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash below which the partial pass samples a document, per source and budget."""
    pending_buckets = targets.selectExpr(
        "key", "budget", "0L AS bucket", "target - passes * source_size AS wanted"
    ).filter("wanted > 0")
    levels = []
    for shift in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        levels.append(
            materialize(_refine_boundary_buckets(doc_stats, pending_buckets, shift))
        )
        pending_buckets = (
            levels[-1].filter("lowest < highest").select(pending_buckets.columns)
        )
        if pending_buckets.isEmpty():
            break
    # Include the boundary document unless omitting it would end closer to the target.
    return (
        reduce(DataFrame.union, levels)
        .filter("lowest = highest")
        .selectExpr("key", "budget", "lowest + INT(2 * wanted >= size) AS threshold")
    )


def _refine_boundary_buckets(
    doc_stats: DataFrame, pending_buckets: DataFrame, shift: int
) -> DataFrame:
    """Split each pending bucket and keep the sub-bucket where the running total reaches the target."""
    bucketed = doc_stats.withColumn("bucket", shiftright("draw", shift))
    histogram = (
        join_lookup(bucketed, pending_buckets, ["key", "bucket"], "inner")
        .withColumn("bucket", shiftright("draw", shift - _BUCKET_BITS))
        .groupBy("key", "budget", "wanted", "bucket")
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    cumulative_window = Window.partitionBy("key", "budget").orderBy("bucket")
    preceding_words = F.sum("size").over(cumulative_window) - col("size")
    with_remaining = histogram.withColumn("wanted", col("wanted") - preceding_words)
    return with_remaining.filter("wanted > 0 AND wanted <= size")
