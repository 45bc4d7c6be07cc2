"""Toxicity scoring based on maximal-scoring segments.

Each word is scored by its log-odds of occurring in toxic versus clean text, under a Dirichlet
prior. One linear scan finds all maximal segments of those scores (Ruzzo and Tompa, 1999), so a
short toxic passage is not diluted by the clean text around it. In clean text of ``n`` words, the
expected number of segments scoring at least ``s`` is ``K n exp(-decay s)`` (Karlin and Altschul,
1990). This extreme-value law, fitted to clean examples, gives each passage's significance, and the
combined evidence of all passages is calibrated into the probability that the text is toxic.

Words are lowercased runs of letters. Word prefixes (stems) are also used as features, so unseen
inflections score like known ones. The lexicon is a table of all significant words and stems. Long
texts are scanned in chunks, with only the segment state carried between chunks.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.arrays import SortedHashTable, distinct, flatten_bytes
from tripmart.llm.lookups import MAX_BROADCAST_ROWS, Lookup
from tripmart.llm.text import let, null_to_empty
from tripmart.llm.toxic_examples import build_weighted_examples
from tripmart.llm.word_features import NO_FEATURE, CompactWords, iter_word_chunks
from tripmart.llm.workers import batch_slices
from tripmart.runtime import materialize
from tripmart.sources.folder import Folder

THRESHOLD = 0.5
FOLDS = 5
PRIOR_COUNT = 1.0
MIN_OCCURRENCES = 3
MIN_WORD_COST = 0.005

# Weighted counts use fixed-point arithmetic in this unit, so sums are order-independent.
_COUNT_UNIT = 2.0**-30
_ALL_WORDS_KEY = NO_FEATURE
_SCAN_RESULT_SCHEMA = "struct<words: long, segments: array<struct<start: long, end: long, score: double>>>"
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
)


class _Segment(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    lower: int


class MaximalSegmentFinder:
    """Finds all maximal segments in a stream of scores in linear time (Ruzzo-Tompa).

    These are the shortest segment with the highest sum and, recursively, those on either side.
    Each candidate links to the nearest earlier one that starts at a lower cumulative score.
    """

    def __init__(self) -> None:
        self._found: list[_Segment] = []
        self._total = 0.0

    def add(self, score: float, start: int, end: int) -> None:
        stack, start_total = self._found, self._total
        self._total += score
        if score <= 0:
            return
        index = len(stack) - 1
        while index >= 0 and (
            stack[index].before >= start_total or stack[index].after < self._total
        ):
            previous = stack[index]
            if previous.before < start_total:
                start = previous.start
                start_total = previous.before
                del stack[index:]
            index = previous.lower
        stack.append(_Segment(start, end, start_total, self._total, index))

    def segments(self) -> list[tuple[int, int, float]]:
        """Return the start, end and total score of each maximal segment."""
        return [(seg.start, seg.end, seg.after - seg.before) for seg in self._found]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic words and stems, plus a pooled default score for all other words.

    There is one set of scores (an edition) per cross-validation fold, trained with that fold held
    out, and a final one trained on all examples. ``marked`` holds each feature's ``key`` and its
    ``scores`` per edition, with 0 where the feature was not selected. It is broadcast only if it
    has at most ``broadcast_rows`` rows.
    """

    marked: DataFrame
    otherwise: tuple[float, ...]
    broadcast_rows: int = MAX_BROADCAST_ROWS

    def search(self, docs_df: DataFrame, edition: Column | int = FOLDS) -> DataFrame:
        """Return each ``row`` with a ``result`` of ``words`` (a count) and maximal ``segments``."""
        lookup = Lookup(
            self.marked,
            lambda batch: (
                words.features.ravel() for words in iter_word_chunks(batch["text"])
            ),
            partial(LexiconScanner, self.otherwise),
            _SCAN_RESULT_SCHEMA,
            broadcast_rows=self.broadcast_rows,
        )
        return lookup.apply(
            docs_df, {"text": null_to_empty("text"), "edition": lit(edition)}
        )


class LexiconScanner:
    """Runs the segment search within one task, using the lexicon entries its texts need."""

    def __init__(self, otherwise: Sequence[float], toxic_features: pa.Table) -> None:
        self._otherwise = otherwise
        keys = toxic_features["key"].to_numpy().view(np.uint64)
        self._places = SortedHashTable.of(keys, np.arange(len(keys)))
        scores = (
            pc.list_flatten(toxic_features["scores"])
            .to_numpy()
            .reshape(-1, len(otherwise))
        )
        # Append a row of zeros for missing features, which map to index -1.
        self._scores = np.vstack([scores, np.zeros(len(otherwise))])

    def __call__(self, batch: pa.RecordBatch) -> pa.StructArray:
        """Scan each text, collapsing each run of unmatched words into a single step."""
        editions = batch["edition"].to_numpy()
        finders = defaultdict(MaximalSegmentFinder)
        n_words, n_code_points = np.zeros((2, len(batch)), np.int64)
        last_match: dict[int, int] = {}
        for words in iter_word_chunks(batch["text"]):
            feature_indices = self._places.get(words.features, -1)
            hits = np.flatnonzero((feature_indices >= 0).any(axis=0)[words.kinds])
            rows = np.searchsorted(words.offsets, hits, "right") - 1
            scores = self._scores[
                feature_indices[:, words.kinds[hits]], editions[rows]
            ].max(axis=0)
            positions = hits + (n_words - words.offsets[:-1])[rows]
            base_offsets = (n_code_points - words.text_offsets[:-1])[rows]
            starts, ends = (
                words.starts[hits] + base_offsets,
                words.ends[hits] + base_offsets,
            )
            matches = (
                array[scores > 0].tolist()
                for array in (rows, positions, scores, starts, ends)
            )
            for row, position, score, start, end in zip(*matches, strict=True):
                n_unmatched = position - last_match.get(row, position - 1) - 1
                finders[row].add(
                    n_unmatched * self._otherwise[editions[row]], start, start
                )
                finders[row].add(score, start, end)
                last_match[row] = position
            n_words += np.diff(words.offsets)
            n_code_points += np.diff(words.text_offsets)
        segments = [
            finders[row].segments() if row in finders else []
            for row in range(len(batch))
        ]
        result = {"words": n_words, "segments": pa.array(segments, _SEGMENTS_TYPE)}
        return pa.record_batch(result).to_struct_array()


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Models clean text as ``exp(log_rate - decay * s)`` segments per word scoring >= ``s``."""

    log_rate: float
    decay: float

    def surprise(self, scan_result: Column, segment: Column) -> Column:
        """Return the negative log expected count of such segments in equally long clean text."""
        return self.decay * segment["score"] - self.log_rate - log(scan_result["words"])

    def evidence(self, scan_result: Column) -> Column:
        """Return ``log1p`` of the total surprise, ignoring segments expected by chance."""

        def add_surprise(acc: Column, segment: Column) -> Column:
            return acc + greatest(self.surprise(scan_result, segment), lit(0.0))

        return log1p(aggregate(scan_result["segments"], lit(0.0), add_surprise))


@dataclass(frozen=True)
class ToxicityModel:
    """Models a text's log-odds of being toxic as ``intercept + slope * evidence``."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def save(self, folder: str) -> None:
        """Persist the model to a new folder, independent of the job's intermediate results."""
        self.lexicon.marked.write.parquet(f"{folder}/lexicon")
        coefs = {"intercept": self.intercept, "slope": self.slope}
        model_json = json.dumps(
            {"otherwise": self.lexicon.otherwise, "law": astuple(self.law), **coefs}
        )
        Folder(self.lexicon.marked.sparkSession, folder).create_text(
            "model.json", model_json
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        params = json.loads(Folder(spark, folder).read_text("model.json"))
        lexicon = Lexicon(
            spark.read.parquet(f"{folder}/lexicon"), tuple(params["otherwise"])
        )
        return cls(
            lexicon,
            ExtremeValueLaw(*params["law"]),
            params["intercept"],
            params["slope"],
        )

    def assess(self, docs_df: DataFrame, significance: float = 0.05) -> DataFrame:
        """Return each ``row`` with a ``verdict`` struct; see ``score_toxicity`` for its fields."""

        def build_verdict(scan_result: Column) -> Column:
            def with_p_value(segment: Column) -> Column:
                expected_count = exp(-self.law.surprise(scan_result, segment))
                return segment.withField("p_value", -expm1(-expected_count))

            passages = transform(scan_result["segments"], with_p_value)
            log_odds = self.intercept + self.slope * self.law.evidence(scan_result)
            return struct(
                (1 / (1 + exp(-log_odds))).alias("score"),
                F.filter(passages, lambda p: p["p_value"] <= significance).alias(
                    "passages"
                ),
            )

        scanned_df = self.lexicon.search(docs_df)
        return scanned_df.select(
            "row", let(col("result"), build_verdict).alias("verdict")
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_log_odds: float = 2.0,
    min_deviance: float = 20.0,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    At most ``max_examples`` labelled IDs are sampled by hash, balanced by class where possible, and
    duplicated passages count once. Null labels are ignored, an ID with conflicting labels is toxic,
    and identical texts take their majority label, with ties resolved as toxic.

    A word or stem is selected if its log-odds reach ``min_log_odds`` and its G-test statistic
    reaches ``min_deviance``. Calibration uses out-of-fold scores and reweights the examples to the
    true class proportions. If the data has no signal, every text scores close to the toxic base
    rate. ``broadcast_rows`` affects only the query plan.
    """
    if min_log_odds <= 0:
        raise ValueError("A word marks toxic text only if its log-odds are above 0")
    examples_df = build_weighted_examples(docs_df, labels, max_examples, broadcast_rows)
    examples_df = examples_df.withColumn("fold", pmod(xxhash64("text"), lit(FOLDS)))
    features_df, default_scores = _select_toxic_features(
        _feature_counts(examples_df), min_log_odds, min_deviance
    )
    lexicon = Lexicon(features_df, default_scores, broadcast_rows)

    scanned_df = materialize(
        lexicon.search(examples_df, col("fold")).selectExpr(
            "row.toxic",
            "CAST(row.weight AS DECIMAL(24, 9)) AS weight",
            "result AS found",
        )
    )
    law = _fit_extreme_value_law(scanned_df.filter("toxic = 0"), min_log_odds)
    evidence_col = F.round(law.evidence(col("found")), 2).alias("evidence")
    histogram = (
        scanned_df.groupBy(evidence_col, "toxic")
        .agg(F.sum("weight"), count("*"))
        .collect()
    )
    evidence, targets, weights, counts = (
        np.array(sorted(histogram), float).reshape(-1, 4).T
    )
    coefs = _fit_logistic_regression(
        evidence, targets, weights * counts.sum() / (weights.sum() or 1)
    )
    return ToxicityModel(lexicon, law, *coefs)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return each document's ``doc_id``, toxicity ``score`` (0 to 1) and significant ``passages``.

    A passage has a ``start`` and exclusive ``end`` in code points, a ``score``, and a ``p_value``:
    the probability that clean text of the same length has a passage scoring at least as high. A
    text with no lexicon matches, such as an empty one, gets no passages and the lowest model score.
    """
    return model.assess(docs_df, significance).select("row.doc_id", "verdict.*")


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    return (
        model.assess(docs_df).filter(col("verdict.score") < threshold).select("row.*")
    )


def _feature_counts(examples_df: DataFrame) -> DataFrame:
    """Return weighted ``clean`` and ``toxic`` counts per feature ``key`` and lexicon edition.

    Key 0 holds the total word counts. Features too rare in toxic texts for any edition are dropped.
    """

    def counts_by_edition(label: int) -> Column:
        predicates = (
            f"cell % 2 = {label} AND cell DIV 2 <> {fold}" for fold in range(FOLDS + 1)
        )
        return F.array(
            *(
                expr(f"sum(IF({predicate}, n, 0))") * _COUNT_UNIT
                for predicate in predicates
            )
        )

    return materialize(
        examples_df.selectExpr("text", "divisors", "2 * fold + toxic AS cell")
        .mapInArrow(_count_features, "key long, cell long, n long")
        .groupBy("key")
        .agg(counts_by_edition(0).alias("clean"), counts_by_edition(1).alias("toxic"))
        .filter(
            (col("key") == _ALL_WORDS_KEY) | (col("toxic")[FOLDS] >= MIN_OCCURRENCES)
        )
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in batch["cell"].unique():
            for examples in batch_slices(batch.filter(pc.equal(batch["cell"], cell))):
                words = CompactWords.of(examples["text"])
                word_counts = _word_counts(
                    words, flatten_bytes(examples["divisors"])[0].view(np.int32)
                )
                feature_indices, word_indices = np.nonzero(words.features != NO_FEATURE)
                features = words.features[feature_indices, word_indices].view(np.int64)
                keys, inverse = distinct(np.append(features, _ALL_WORDS_KEY))
                counts = np.zeros(len(keys), np.int64)
                np.add.at(
                    counts,
                    inverse,
                    np.append(word_counts[word_indices], word_counts.sum()),
                )
                cells = pa.repeat(cell, len(keys))
                yield pa.record_batch({"key": keys, "cell": cells, "n": counts})


def _word_counts(words: CompactWords, divisors: np.ndarray) -> np.ndarray:
    """Count each word once per text, at its maximum weight, so repetition cannot inflate it."""
    doc_indices = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    doc_word_pairs, inverse = distinct(doc_indices << 32 | words.kinds)
    weights = np.zeros(len(doc_word_pairs))
    counts = np.zeros(words.features.shape[1], np.int64)
    np.maximum.at(weights, inverse, 1 / divisors)
    np.add.at(
        counts,
        doc_word_pairs & 0xFFFFFFFF,
        np.ceil(weights / _COUNT_UNIT).astype(np.int64),
    )
    return counts


def _select_toxic_features(
    counts_df: DataFrame, min_log_odds: float, min_deviance: float
) -> tuple[DataFrame, tuple[float, ...]]:
    """Return features that meet both thresholds in any edition, and per-edition default scores."""
    totals_row = counts_df.filter(col("key") == _ALL_WORDS_KEY).first()
    totals = (
        zip(totals_row.clean, totals_row.toxic)
        if totals_row
        else [(0.0, 0.0)] * (FOLDS + 1)
    )
    fold_stats = [
        _FoldStats(fold, *word_counts) for fold, word_counts in enumerate(totals)
    ]
    scores = F.array(*(stats.score(min_log_odds, min_deviance) for stats in fold_stats))
    features_df = materialize(
        counts_df.withColumn("scores", scores).filter(array_max("scores") > 0)
    )
    default_scores = (
        features_df.filter("key & 1 = 1")
        .select(*(s.score_of_others() for s in fold_stats))
        .first()
    )
    return features_df.select("key", "scores"), tuple(default_scores)


class _FoldStats(NamedTuple):
    """Word totals for one edition. Derived statistics are null unless both classes have words."""

    number: int
    clean_words: float
    toxic_words: float

    def score(self, min_log_odds: float, min_deviance: float) -> Column:
        clean_count = f"clean[{self.number}]"
        toxic_count = f"toxic[{self.number}]"
        pooled_rate = f"try_divide({clean_count} + {toxic_count}, {self.clean_words + self.toxic_words}D)"
        deviance = " + ".join(
            f"2 * nvl({observed} * ln(try_divide({observed}, {pooled_rate} * {total_words}D)), 0)"
            for observed, total_words in (
                (clean_count, self.clean_words),
                (toxic_count, self.toxic_words),
            )
        )
        log_odds = expr(self._log_odds(clean_count, toxic_count))
        is_significant = expr(
            f"{toxic_count} >= {MIN_OCCURRENCES} AND {deviance} >= {min_deviance}"
        )
        return when(is_significant & (log_odds >= min_log_odds), log_odds).otherwise(
            0.0
        )

    def score_of_others(self) -> Column:
        """Return the default word score as an aggregate over the selected whole-word features."""

        def unselected_count_sql(label: str, total_words: float) -> str:
            fixed_point_count = f"BIGINT({label}[{self.number}] / {_COUNT_UNIT}D)"
            selected_count = (
                f"sum({fixed_point_count}) FILTER (WHERE scores[{self.number}] > 0)"
            )
            return f"{total_words}D - nvl({selected_count}, 0) * {_COUNT_UNIT}D"

        counts = unselected_count_sql("clean", self.clean_words), unselected_count_sql(
            "toxic", self.toxic_words
        )
        return least(expr(self._log_odds(*counts)), lit(-MIN_WORD_COST))

    def _log_odds(self, clean_count: str, toxic_count: str) -> str:
        """Build the log-odds SQL. The Dirichlet prior assumes the same rate in both classes."""
        prior = f"try_divide({PRIOR_COUNT}D, {self.clean_words + self.toxic_words}D)"
        return (
            f"ln((try_divide({toxic_count}, {self.toxic_words}D) + {prior})"
            f" / (try_divide({clean_count}, {self.clean_words}D) + {prior}))"
        )


def _fit_extreme_value_law(clean_df: DataFrame, min_score: float) -> ExtremeValueLaw:
    """Fit an exponential tail to clean segment scores above the minimum possible score.

    One pseudo-segment keeps the fit well defined. Its decay is 1, as expected for true log-odds.
    """
    excess = aggregate(
        "found.segments.score", lit(0.0), lambda acc, s: acc + s - min_score
    )
    metrics = (lit(1), col("found.words"), size("found.segments"), excess)
    agg_exprs = (
        F.sum((col("weight") * metric).cast("decimal(28, 6)")) for metric in metrics
    )
    n_rows, total_weight, *sums = (
        float(x or 0) for x in clean_df.select(count("*"), *agg_exprs).first()
    )
    n_words, n_segments, total_excess = (
        total * n_rows / (total_weight or 1) + 1 for total in sums
    )
    decay = n_segments / total_excess
    return ExtremeValueLaw(math.log(n_segments / n_words) + decay * min_score, decay)


def _fit_logistic_regression(
    evidence: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, with a weak L2 prior towards a positive slope."""
    prior, reg_param = np.array([-3.0, 1.5]), 0.1
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        gradient = inputs.T @ (weights * (probs - targets)) + reg_param * (
            coefs - prior
        )
        hessian = (
            inputs.T * weights * probs * (1 - probs)
        ) @ inputs + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1)
    return float(coefs[0]), max(float(coefs[1]), 0.0)
