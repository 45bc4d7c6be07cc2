"""Build toxicity training examples, weighted so that duplicated text counts only once.

Without weighting, harmless words in a heavily duplicated toxic text would look toxic. Dropping
near-duplicates is not an option, because distinct comments in the same site template also look
similar. Instead, every distinct text is kept and weights are assigned per word:

- A word in a passage shared by ``n`` examples has weight ``1 / n``. Unshared words have weight 1.
- Shared phrases shorter than a passage keep full weight, because insults naturally recur.
- A text is a near-duplicate within a toxic family (a cluster of similar texts) if most of its words
  are covered by shared shingles that are rare in clean examples. The family then explains its
  label, so its small edits get no more weight than the surrounding passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, struct, when, xxhash64

from tripmart.llm.arrays import (
    SortedHashTable,
    binary_array,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tripmart.llm.lookups import Lookup
from tripmart.llm.text import null_to_empty
from tripmart.llm.word_features import CompactWords
from tripmart.llm.workers import batch_slices, ship_library
from tripmart.runtime import materialize

SHINGLE_SIZE = 5
PASSAGE_WORDS = 15
# Minimum toxic-to-clean ratio of occurrence rates for a shingle to belong to a toxic family.
FAMILY_ODDS = 4


def build_weighted_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, broadcast_rows: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled IDs and materialize their distinct, weighted texts.

    Returns ``text``, ``toxic``, ``divisors`` (per-word weight divisors as 32-bit integers) and
    ``weight`` (the mean word weight multiplied by the example's sampling weight).
    """
    ship_library(docs_df.sparkSession)
    examples_df = _sample_balanced_examples(docs_df, labels_df, max_examples)
    n_toxic, n_clean = examples_df.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    shared_shingles_df = (
        examples_df.mapInArrow(_count_shingles, "key long, holders long, toxic long")
        .groupBy("key")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .filter("holders > 1")
        .selectExpr(
            "key",
            "holders",
            f"toxic * {n_clean} >= {FAMILY_ODDS} * (holders - toxic) * {n_toxic} AS in_family",
        )
    )
    weight_lookup = Lookup(
        materialize(shared_shingles_df),
        lambda batch: [_hash_shingles(CompactWords.of(batch["text"]))[0]],
        _WordWeightLookup,
        "struct<divisors: binary, mean: double>",
        broadcast_rows=broadcast_rows,
    )
    return materialize(
        weight_lookup.apply(examples_df, {"text": col("text")}).selectExpr(
            "row.text",
            "row.toxic",
            "result.divisors",
            "result.mean * row.stands_for AS weight",
        )
    )


def compute_word_divisors(doc_freqs: np.ndarray, in_family: np.ndarray) -> np.ndarray:
    """Compute each word's weight divisor from the document frequencies of a text's shingles."""
    word_freqs = _reduce_covering_windows(np.max, doc_freqs, SHINGLE_SIZE)
    width = min(PASSAGE_WORDS, len(word_freqs))
    gap_filled = _reduce_covering_windows(
        np.min, _reduce_sliding_windows(np.max, word_freqs, width), width
    )
    passage_freqs = _reduce_covering_windows(
        np.max, _reduce_sliding_windows(np.min, gap_filled, width), width
    )
    is_near_duplicate = (
        _reduce_covering_windows(np.max, in_family, SHINGLE_SIZE).mean() > 0.5
    )
    return passage_freqs if is_near_duplicate else np.minimum(word_freqs, passage_freqs)


def _reduce_sliding_windows(
    reduce_fn: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    return reduce_fn(sliding_window_view(values, width).T, axis=0)


def _reduce_covering_windows(
    reduce_fn: Callable, window_values: np.ndarray, width: int
) -> np.ndarray:
    """For each position, reduce the values of all windows that cover it."""
    indices = np.arange(1 - width, len(window_values) + width - 1)
    return _reduce_sliding_windows(
        reduce_fn, window_values.take(indices, mode="clip"), width
    )


def _sample_balanced_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Draw a class-balanced sample and deduplicate its texts, labelling each by majority vote.

    Each class gets half of the sample, plus any quota the other class cannot fill.
    """
    labelled_df = materialize(
        labels_df.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    class_counts = labelled_df.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    toxic_quota = min(
        class_counts[1], max(max_examples // 2, max_examples - class_counts[0])
    )
    clean_df, toxic_df = (
        labelled_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(quota)
        .withColumn("stands_for", lit(max(class_counts[label] / max(quota, 1), 1.0)))
        for label, quota in enumerate([max_examples - toxic_quota, toxic_quota])
    )
    vote = struct("toxic", "stands_for")
    majority_vote = when(avg("toxic") >= 0.5, F.max(vote)).otherwise(F.min(vote))
    return materialize(
        docs_df.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("text")
        .agg(majority_vote.alias("vote"))
        .select("text", "vote.*")
    )


def _hash_shingles(words: CompactWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word shingles and the per-text offsets into them."""
    counts = (np.diff(words.offsets) - SHINGLE_SIZE + 1).clip(min=0)
    starts = concat_ranges(words.offsets[:-1], counts)
    word_hashes = (
        words.features[0][words.kinds[starts + i]] for i in range(SHINGLE_SIZE)
    )
    hashes = reduce(lambda acc, word_hash: mix64(acc) + word_hash, word_hashes)
    return hashes.view(np.int64), lengths_to_offsets(counts)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (examples for batch in batches for examples in batch_slices(batch)):
        shingles, offsets = _hash_shingles(CompactWords.of(examples["text"]))
        keys, inverse = distinct(shingles)
        doc_shingle_pairs, _ = distinct(
            np.repeat(np.arange(len(examples)), np.diff(offsets)) << 32 | inverse
        )
        is_toxic = examples["toxic"].to_numpy()[doc_shingle_pairs >> 32] == 1
        shingles = doc_shingle_pairs & 0xFFFFFFFF
        doc_freqs = np.bincount(shingles), np.bincount(
            shingles[is_toxic], minlength=len(keys)
        )
        yield pa.record_batch([keys, *doc_freqs], ["key", "holders", "toxic"])


class _WordWeightLookup:
    """Computes word weights for examples. An entry's lowest bit flags toxic family membership."""

    def __init__(self, shared_shingles: pa.Table) -> None:
        keys, doc_freqs, in_family = (
            shared_shingles[name].to_numpy() for name in ("key", "holders", "in_family")
        )
        self._shared = SortedHashTable.of(
            keys, (2 * doc_freqs + in_family).astype(np.int32)
        )

    def __call__(self, batch: pa.RecordBatch) -> pa.StructArray:
        words = CompactWords.of(batch["text"])
        shingles, offsets = _hash_shingles(words)
        entries = self._shared.get(shingles, 0)
        divisors = np.ones(len(words.kinds), np.int32)
        mean_weights = np.ones(len(batch))
        for row, (start, end) in enumerate(pairwise(offsets)):
            if (row_entries := entries[start:end]).any():
                row_divisors = compute_word_divisors(
                    (row_entries >> 1).clip(min=1), row_entries & 1
                )
                divisors[words.offsets[row] : words.offsets[row + 1]] = row_divisors
                mean_weights[row] = np.mean(1 / row_divisors)
        weights = {
            "divisors": binary_array(divisors, words.offsets),
            "mean": mean_weights,
        }
        return pa.record_batch(weights).to_struct_array()
