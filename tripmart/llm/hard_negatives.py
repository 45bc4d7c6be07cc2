"""Exact hard-negative mining with BOND, a branch-and-bound columnar scan (de Vries et al., 2002).

Each block of vectors is stored in columnar layout. For each anchor, columns are scanned in
descending order of the anchor's component magnitudes, accumulating a partial inner product per
candidate. Per-column minima and maxima bound the contribution of the remaining columns. Every few
columns, a bitmap prunes the candidates that can no longer reach the top k of any requested score
window. After the last column the bounds are zero, so the remaining scores are exact.

Rows are partitioned into blocks and anchors into batches, both of bounded size, and each task scans
one block for one batch. No vectors are collected to the driver, and even a label or vector shared
by a third of all rows causes no skew. The cost is that of an exact search: O(anchors * rows).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.workers import assign_shards, ship_library
from tripmart.runtime import materialize

BLOCK_COMPONENTS = 2**21
BATCH_ANCHORS = 2048

_COLUMNS_PER_STEP = 8
_MAX_SCORE = 2**63 - 1
# Any two partial products or bounds below this limit can be added without int64 overflow.
_MAX_SAFE_SUM = 2**61
# Rows whose largest component exceeds the typical maximum by this factor are scanned separately.
_OUTLIER_FACTOR = 16
_ANCHOR_KEYS = ["anchor_id", "anchor_digest"]
_MATCH_COLUMNS = ["label", "vector"]
_HITS_SCHEMA = "anchor_id long, anchor_digest long, window int, vec_id long, score long"


@dataclass(frozen=True)
class ScoreBand:
    """The inclusive score range for hard negatives, as fractions of the positive's score.

    The lower bound excludes easy negatives, and the upper bound excludes likely false negatives.
    """

    low: Fraction
    high: Fraction

    def around(self, score: Column) -> Column:
        """Return the minimum and maximum integer scores in the band, using exact arithmetic."""

        def scale_and_floor(ratio: Fraction) -> Column:
            scaled = score.cast("decimal(19, 0)") * ratio.numerator
            floored = scaled - pmod(scaled, lit(ratio.denominator))
            limit = lit(_MAX_SCORE)
            return greatest(least(floored / ratio.denominator, limit), -limit).cast(
                "long"
            )

        return array(-scale_and_floor(-self.low), scale_and_floor(self.high))


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, as a double to avoid long overflow.

    Returns null if the vector is null or any scaled component is null or non-finite.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < math.inf)
    # Spark's floor returns a long. Doubles too large for a long are already integral.
    floored = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x)
    )
    return when(is_finite, floored)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int,
    n_negatives: int,
    band: ScoreBand,
    scale: float = 256,
    block_components: int = BLOCK_COMPONENTS,
    batch_anchors: int = BATCH_ANCHORS,
) -> DataFrame:
    """Find the top-scoring rows of other labels within ``band`` for each anchor-positive pair.

    ``vectors`` must have ``vec_id``, ``label`` and ``embedding`` columns. A row's score is the
    inner product of its vector and the anchor's after ``quantize_vector``, with the shorter one
    zero-padded. Rows are ranked by descending score, then ascending ID. An anchor's positives are
    the top ``n_positives`` rows with the same label, and each gets up to ``n_negatives`` negatives.
    Rows with the anchor's ID are excluded from both. A positive scoring below zero has an empty
    band.

    Rows with a null ID, label or quantized vector are dropped. Duplicate rows count as separate
    candidates but are deduplicated as anchors. Extra columns are ignored, and empty input produces
    an empty result. Scores are exact for components of any magnitude; pairs whose score overflows
    a long are skipped.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("At least one positive and one negative are wanted")
    ship_library(vectors.sparkSession)
    rows = materialize(
        vectors.select(
            col("vec_id").cast("long"),
            "label",
            quantize_vector("embedding", scale).alias("vector"),
            coalesce(is_anchor, lit(False)).alias("is_anchor"),
        ).filter("vec_id IS NOT NULL AND label IS NOT NULL")
    ).filter("vector IS NOT NULL")
    dimension, n_anchors = rows.selectExpr(
        "max(size(vector))", "count_if(is_anchor)"
    ).first()
    rows_per_block = max(block_components // (dimension or 1), 1)
    blocks, n_blocks = assign_shards(
        rows.drop("is_anchor"), 8 * block_components, rows_per_block
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_batches = max(math.ceil(n_anchors / batch_anchors), parallelism // n_blocks, 1)
    grid = _BlockGrid(blocks.withColumnRenamed("lot", "block"), n_blocks, n_batches)

    anchor_rows = rows.filter("is_anchor").select(
        "vec_id", xxhash64(*_MATCH_COLUMNS), *_MATCH_COLUMNS
    )
    anchors = materialize(anchor_rows.distinct().toDF(*_ANCHOR_KEYS, *_MATCH_COLUMNS))
    full_range = array(array(lit(-_MAX_SCORE), lit(_MAX_SCORE)))
    pos_df = materialize(
        grid.search(anchors.withColumn("windows", full_range), n_positives, True)
    )

    scores = sort_array(collect_list(struct("rank", "score")))["score"]
    windows = pos_df.groupBy(*_ANCHOR_KEYS).agg(
        transform(scores, band.around).alias("windows")
    )
    neg_df = grid.search(anchors.join(windows, _ANCHOR_KEYS), n_negatives, False)
    pos_cols = (
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return neg_df.join(
        pos_df.selectExpr(*_ANCHOR_KEYS, *pos_cols), [*_ANCHOR_KEYS, "window"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class ColumnBlock:
    """Integer vectors stored as one contiguous column per dimension, with min/max statistics.

    Searches that could overflow int64 fall back to Python's arbitrary-precision integers.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._least = vectors.min(axis=0)
        self._most = vectors.max(axis=0)
        self._largest = int(np.abs(vectors).max(initial=1))
        self._columns = np.ascontiguousarray(
            vectors.T, np.min_scalar_type(-self._largest - 1)
        )
        self.values_read = 0

    def search(
        self,
        anchor: np.ndarray,
        eligible: np.ndarray,
        windows: Sequence[Sequence[int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of the top ``k`` eligible rows in each inclusive window.

        Ties are broken by ascending row index.
        """
        score_bound = len(anchor) * int(np.abs(anchor).max(initial=1)) * self._largest
        anchor = anchor.astype(np.int64 if score_bound < _MAX_SAFE_SUM else object)
        dim_order = np.argsort(-np.abs(anchor), kind="stable")[
            : np.count_nonzero(anchor)
        ]
        term_bounds = anchor[dim_order] * np.array(
            [self._least[dim_order], self._most[dim_order]]
        )
        min_remaining, max_remaining = (
            np.append(np.cumsum(terms[::-1])[::-1], 0).tolist()
            for terms in (term_bounds.min(axis=0), term_bounds.max(axis=0))
        )
        # float32 multiplication is faster, and is exact for integers of up to 24 bits.
        fits_float32 = (
            score_bound < _MAX_SAFE_SUM
            and np.abs(term_bounds).max(axis=0).sum() < 2**24
        )
        dtype = np.float32 if fits_float32 else anchor.dtype

        rows = np.flatnonzero(eligible)
        scores = np.zeros(len(rows), anchor.dtype)
        min_scores = [low for low, _ in windows]
        max_scores = [high for _, high in windows]
        for start in range(0, len(dim_order), _COLUMNS_PER_STEP):
            dims = dim_order[start : start + _COLUMNS_PER_STEP]
            scores += self._products(anchor[dims].astype(dtype), dims, rows).astype(
                anchor.dtype
            )
            min_gain = min_remaining[start + len(dims)]
            max_gain = max_remaining[start + len(dims)]
            bitmap = np.zeros(len(rows), bool)
            for i, max_score in enumerate(max_scores):
                if min_scores[i] - min_gain <= max_score - max_gain:
                    guaranteed = scores[
                        _between(scores, min_scores[i] - min_gain, max_score - max_gain)
                    ]
                    if len(guaranteed) >= k:
                        min_scores[i] = int(np.partition(guaranteed, -k)[-k]) + min_gain
                if min_scores[i] <= max_score:
                    bitmap |= _between(
                        scores, min_scores[i] - max_gain, max_score - min_gain
                    )
            if not bitmap.all():
                rows, scores = rows[bitmap], scores[bitmap]

        results = []
        for min_score, max_score in zip(min_scores, max_scores, strict=True):
            in_window = np.flatnonzero(_between(scores, min_score, max_score))
            top_k = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
            results.append((rows[top_k], scores[top_k].astype(np.int64)))
        return results

    def _products(
        self, weights: np.ndarray, dims: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute partial inner products over ``dims`` for the given rows.

        While many rows remain, reading whole columns is cheaper than gathering individual values.
        """
        is_dense = 8 * len(rows) > self._columns.shape[1]
        values = self._columns[dims] if is_dense else self._columns[np.ix_(dims, rows)]
        self.values_read += values.size
        products = weights @ values.astype(weights.dtype)
        return products[rows] if is_dense else products


@dataclass(frozen=True)
class _BlockGrid:
    """A search grid that pairs every numbered block of rows with every batch of anchors."""

    blocks: DataFrame
    n_blocks: int
    n_batches: int

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each anchor's score ``windows``, with their ``rank``."""

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(count - 1)))

        def scan_tile(rows: pa.Table, batch: pa.Table) -> pa.Table:
            return _scan_block(rows, batch, k, same_label)

        spark = anchors.sparkSession
        max_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * spark.sparkContext.defaultParallelism,
        )
        batch_id = pmod(xxhash64(*_ANCHOR_KEYS), lit(self.n_batches))
        inputs = (
            self.blocks.withColumn("batch", explode_range(self.n_batches)),
            anchors.withColumn("batch", batch_id).withColumn(
                "block", explode_range(self.n_blocks)
            ),
        )
        # Set the partition count explicitly, or Spark would coalesce these small partitions.
        n_partitions = min(2 * self.n_blocks * self.n_batches, max_partitions)
        keys = ["block", "batch"]
        left, right = (
            df.repartition(n_partitions, *keys).groupBy(*keys) for df in inputs
        )
        rank_window = Window.partitionBy(*_ANCHOR_KEYS, "window").orderBy(
            desc("score"), "vec_id"
        )
        hits = left.cogroup(right).applyInArrow(scan_tile, _HITS_SCHEMA)
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _scan_block(
    rows: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    rows = rows.sort_by("vec_id")
    if len(rows) and len(anchors):
        combined = pa.concat_tables(
            [table.select(_MATCH_COLUMNS) for table in (rows, anchors)]
        )
        labels = (
            combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        vectors = _pad_vectors(combined["vector"].combine_chunks())
        row_ids = rows["vec_id"].to_numpy()
        anchor_ids = anchors["anchor_id"].to_numpy()
        for subset in _split_by_magnitude(vectors[: len(rows)]):
            block = ColumnBlock(_to_integers(vectors[subset]))
            block_labels = labels[subset]
            block_row_ids = row_ids[subset]
            for anchor, windows in enumerate(anchors["windows"].to_pylist()):
                eligible = (block_labels == labels[len(rows) + anchor]) == same_label
                eligible &= block_row_ids != anchor_ids[anchor]
                top_k = block.search(
                    _to_integers(vectors[len(rows) + anchor]), eligible, windows, k
                )
                for window, (indices, scores) in enumerate(top_k):
                    results.append(
                        np.broadcast_arrays(anchor, window, subset[indices], scores)
                    )
    anchor, window, row, score = np.concatenate(results, axis=1)
    key_columns = {name: anchors[name].take(anchor) for name in _ANCHOR_KEYS}
    hits = {
        "window": window.astype(np.int32),
        "vec_id": rows["vec_id"].take(row),
        "score": score,
    }
    return pa.table(key_columns | hits)


def _split_by_magnitude(vectors: np.ndarray) -> list[np.ndarray]:
    """Split row indices into inliers and outliers, since one outlier would loosen every bound."""
    max_abs = np.abs(vectors).max(axis=1, initial=1)
    is_outlier = max_abs / _OUTLIER_FACTOR > np.quantile(max_abs, 0.9, method="lower")
    return [np.flatnonzero(mask) for mask in (~is_outlier, is_outlier) if mask.any()]


def _to_integers(values: np.ndarray) -> np.ndarray:
    """Convert integral doubles to int64 if they all fit safely, otherwise to Python integers."""
    if np.abs(values).max(initial=0) < _MAX_SAFE_SUM:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _between(scores: np.ndarray, low: int, high: int) -> np.ndarray:
    return (scores >= low) & (scores <= high)
