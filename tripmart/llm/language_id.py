"""Language identification using interpolated Kneser-Ney character models.

A text is assigned the language whose model gives the lowest cross-entropy per character. It is
rejected if that value is still higher than for nearly all unseen texts in the language. To estimate
how unseen texts score, calibration models are trained alongside the final ones, from the same
counts minus those of a holdout set.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    exp,
    expr,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripmart.llm.kneser_ney import (
    UNSEEN_ENTROPY,
    CharacterModels,
    count_ngrams,
    estimate_weights,
)
from tripmart.llm.lookups import MAX_BROADCAST_ROWS
from tripmart.llm.text import let
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize
from tripmart.sources.folder import Folder

UNDETERMINED = "und"
HOLDOUT_FRACTION = 0.1
# Length in characters at which sampling noise affects cross-entropy as much as the topic does.
SHORT_TEXT_LENGTH = 200
# Uncertainty margin, in nats, added to the tolerance when each language has one holdout text.
DOUBT = 0.3
SHARPNESS_GRID = np.geomspace(0.05, 20, 40)


@dataclass(frozen=True)
class Calibration:
    """``typical`` is each language's median cross-entropy, ``tolerance`` is the maximum accepted
    excess over it, and ``sharpness`` scales cross-entropy differences to produce probabilities.
    """

    typical: tuple[float, ...]
    tolerance: float
    sharpness: float


@dataclass(frozen=True)
class LanguageModels:
    """Calibrated models for a set of ``languages``, indexed in sorted name order."""

    languages: tuple[str, ...]
    models: CharacterModels
    calibration: Calibration

    def save(self, path: str) -> None:
        """Write the models to a new directory so they outlive the job's intermediate results."""
        self.models.weights.write.parquet(f"{path}/weights")
        metadata_json = json.dumps(
            {"languages": self.languages, **asdict(self.calibration)}
        )
        Folder(self.models.weights.sparkSession, path).create_text(
            "model.json", metadata_json
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModels:
        metadata = json.loads(Folder(spark, path).read_text("model.json"))
        languages = tuple(metadata.pop("languages"))
        median_entropies = tuple(metadata.pop("typical"))
        models = CharacterModels(spark.read.parquet(f"{path}/weights"), len(languages))
        return cls(languages, models, Calibration(median_entropies, **metadata))


def train_language_models(
    docs: DataFrame,
    max_holdout_size: int = 10_000,
    rejection_rate: float = 0.01,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> LanguageModels:
    """Train one model per ``lang`` value, ignoring rows with a null label or no letters.

    The final models use every n-gram of every text. For calibration, each language holds out about
    10% of its texts (at least one), or the second half of its text if it has only one. At most
    ``max_holdout_size`` texts are scored, and the tolerance is set to reject ``rejection_rate`` of
    them. ``broadcast_rows`` affects only the query plan.
    """
    sample_hash = pmod(xxhash64("doc_id", "text"), lit(2**40)) / 2**40
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", "text", sample_hash.alias("draw"))
    hash_bounds = F.min("draw").alias("lowest"), F.max("draw").alias("highest")
    language_stats = materialize(
        labelled.groupBy("lang").agg(count("*").alias("size"), *hash_bounds)
    )
    languages = tuple(
        sorted(name for (name,) in language_stats.select("lang").collect())
    )
    language_id = (
        array_position(_literal_array(languages, "string"), col("lang")) - 1
    ).cast("int")
    texts = join_lookup(
        labelled,
        language_stats.withColumn("language", language_id),
        ["lang"],
        counts="size",
    )
    holdout = materialize(
        _select_holdout(texts, max_holdout_size / max(len(languages), 1))
    )

    # Calibration model ids start after the ids of all the final models.
    partial_counts = count_ngrams(texts).selectExpr("*", "n AS rest")
    partial_counts = partial_counts.union(
        count_ngrams(holdout).selectExpr("language", "gram", "0", "-n")
    )
    counts = partial_counts.groupBy("language", "gram").agg(
        *(F.sum(n).alias(n) for n in ("n", "rest"))
    )
    stack_sql = (
        f"stack(2, language, n, language + {len(languages)}, rest) AS (language, n)"
    )
    weights = estimate_weights(counts.selectExpr("gram", stack_sql).filter("n > 0"))

    def select_models(first_id: int) -> CharacterModels:
        model_weights = weights.filter(
            col("language").between(first_id, first_id + len(languages) - 1)
        )
        model_weights = model_weights.withColumn("language", col("language") - first_id)
        return CharacterModels(model_weights, len(languages), broadcast_rows)

    holdout_scores = _score_holdout(
        select_models(len(languages)), holdout, max_holdout_size
    )
    return LanguageModels(
        languages, select_models(0), calibrate(*holdout_scores, rejection_rate)
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, predicted ``lang``, ``score``, ``cross_entropy`` and ``rejected`` per document.

    The score is the probability of the predicted language among the trained ones; ties are broken
    by name. ``rejected`` means the text fits none of them. A text with no letters, or any text if
    no languages were trained, is rejected as ``und`` with score 0 and a null cross-entropy.
    """
    languages = _literal_array(models.languages, "string")
    calibration = models.calibration

    def build_prediction(best: Column) -> Column:
        logit_scale = calibration.sharpness * sqrt(best["characters"])

        def add_odds(acc: Column, candidate: Column) -> Column:
            return acc + exp(logit_scale * (best["entropy"] - candidate["entropy"]))

        median_entropy = _literal_array(calibration.typical, "double")[best["language"]]
        excess = (best["entropy"] - median_entropy) / sqrt(
            1 + SHORT_TEXT_LENGTH / best["characters"]
        )
        prediction = struct(
            languages[best["language"]].alias("lang"),
            (1 / aggregate("result", lit(0.0), add_odds)).alias("score"),
            best["entropy"].alias("cross_entropy"),
            (excess > calibration.tolerance).alias("rejected"),
        )
        return when(best["characters"] > 0, prediction)

    predictions = models.models.measure(docs).withColumn(
        "verdict", let(array_min("result"), build_prediction)
    )
    defaults = {"lang": UNDETERMINED, "score": 0.0, "rejected": True}
    return predictions.select("row.doc_id", "verdict.*").fillna(defaults)


def calibrate(
    entropies: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    rejection_rate: float,
) -> Calibration:
    """Fit a calibration to holdout texts' per-language cross-entropies, lengths and true labels.

    The tolerance is pooled across languages, so those with little data rely on the others. A
    language with no holdout texts uses the overall median as its typical cross-entropy.
    """
    if not len(labels):
        return Calibration((UNSEEN_ENTROPY,) * entropies.shape[1], 0.0, 1.0)
    label_entropies = entropies[np.arange(len(labels)), labels]
    unique_labels = np.unique(labels)
    median_entropies = np.full(entropies.shape[1], np.median(label_entropies))
    median_entropies[unique_labels] = [
        np.median(label_entropies[labels == label]) for label in unique_labels
    ]
    excess = (label_entropies - median_entropies[labels]) / np.sqrt(
        1 + SHORT_TEXT_LENGTH / lengths
    )
    margin = DOUBT / np.sqrt(len(labels) - len(unique_labels) + 1)

    def penalized_log_likelihood(sharpness: float) -> float:
        """The penalty keeps the sharpness finite when every text is classified correctly."""
        log_odds = (
            sharpness
            * np.sqrt(lengths)[:, None]
            * (label_entropies[:, None] - entropies)
        )
        return -np.logaddexp.reduce(log_odds, axis=1).sum() - sharpness

    tolerance = np.quantile(excess, 1 - rejection_rate, method="higher") + margin
    sharpness = max(SHARPNESS_GRID, key=penalized_log_likelihood)
    return Calibration(
        tuple(median_entropies.tolist()), float(tolerance), float(sharpness)
    )


def _select_holdout(texts: DataFrame, max_per_language: float) -> DataFrame:
    """Select the texts excluded from the calibration models. Each language's first has ``turn`` 0."""
    fraction = least(lit(HOLDOUT_FRACTION), max_per_language / col("size"))
    is_first = expr("draw = lowest")
    is_only = expr("lowest = highest")
    second_half = expr("substr(text, length(text) DIV 2 + 1)")
    return texts.filter(is_first | (col("draw") < least(fraction, "highest"))).select(
        "language",
        when(is_only, second_half).otherwise(col("text")).alias("text"),
        when(is_first, 0.0).otherwise(try_divide("draw", fraction)).alias("turn"),
    )


def _score_holdout(
    models: CharacterModels, holdout: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scored = materialize(
        models.measure(holdout).select("row.turn", "row.language", "result")
    )
    with_letters = scored.filter("get(result, 0).characters > 0").distinct()
    sample = with_letters.orderBy("turn", "language").limit(limit).toArrow()
    results = sample["result"].combine_chunks()
    row_indices = pc.list_parent_indices(results).to_numpy()
    entropy, language, characters = (
        field.to_numpy() for field in results.flatten().flatten()
    )
    entropies = np.full((len(sample), models.languages), UNSEEN_ENTROPY)
    lengths = np.ones(len(sample))
    entropies[row_indices, language], lengths[row_indices] = entropy, characters
    return entropies, lengths, sample["language"].to_numpy()


def _literal_array(values: tuple, element_type: str) -> Column:
    return array(*map(lit, values)).cast(f"array<{element_type}>")
