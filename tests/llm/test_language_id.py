"""Test language models against a recursive Kneser-Ney reference and on unseen texts."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents, get_executed_plan, generate_text
from tests.support import assert_same_rows, collect_tuples
from tripmart.llm import lookups
from tripmart.llm.language_id import (
    SHARPNESS_GRID,
    LanguageModels,
    calibrate,
    identify_languages,
    train_language_models,
)

# Synthetic languages, each defined by its syllables.
LANGUAGES = {
    "aa": "ka lo mi ne ru sa".split(),
    "bb": "ka ol im én ur sch".split(),
    "cc": "жэюя",
}
TRAINING_ROWS = [
    (n, generate_text(n, 60, LANGUAGES[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 200)
]
TRAINING_ROWS += [
    (900, generate_text(0, 60, LANGUAGES["cc"]), "cc"),
    (901, "ka", None),
    (902, "12", "digits"),
]
MANY_LANGUAGES = {
    f"l{n:02}": generate_text(n, 8, "abdeiklmnosu").split() for n in range(99)
}
MANY_LANGUAGES["zh"] = [chr(0x4E00 + n) for n in range(20_000)]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(documents(spark, TRAINING_ROWS, "lang"))


@pytest.fixture(scope="module")
def hundred_texts() -> list[tuple[int, str, str]]:
    rows = [
        (n, generate_text(n, 40, MANY_LANGUAGES[lang]), lang)
        for n, lang in enumerate([*MANY_LANGUAGES] * 2)
    ]
    return [
        *rows,
        (1, generate_text(1, 30_000, MANY_LANGUAGES["zh"]), "zh"),
        (2, "Ka-lo, MI! 힣힣 힣", "l00"),
    ]


@pytest.fixture(scope="module")
def hundred(spark, hundred_texts):
    return train_language_models(documents(spark, hundred_texts, "lang"))


def extract_ngrams(text: str) -> list[str]:
    padded = "   " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [padded[n : n + 4] for n in range(len(padded) - 3)]


def kneser_ney(counts: Counter):
    """Return a function giving the conditional probability of an n-gram's last character."""
    if "" in counts:
        return lambda ngram: 2**-16
    lower_order_model = kneser_ney(Counter(ngram[1:] for ngram in counts))
    distinct_counts = Counter(g[:-1] for g in counts)
    context_totals = Counter(g[:-1] for g in counts.elements())
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)

    def probability(ngram: str) -> float:
        if not (total := context_totals[ngram[:-1]]):
            return lower_order_model(ngram[1:])
        discounted_count = max(counts[ngram] - discount, 0)
        return (
            discounted_count
            + discount * distinct_counts[ngram[:-1]] * lower_order_model(ngram[1:])
        ) / total

    return probability


def test_scores_match_kneser_ney_reference_for_100_languages(
    spark, hundred, hundred_texts
):
    counts = {lang: Counter() for lang in sorted(MANY_LANGUAGES)}
    for _, text, lang in hundred_texts:
        counts[lang].update(extract_ngrams(text))
    reference_models = list(map(kneser_ney, counts.values()))
    eval_texts = [
        generate_text(7000 + n, 1 + n % 5, MANY_LANGUAGES[lang])
        for n, lang in enumerate([*MANY_LANGUAGES][::9])
    ]
    eval_texts += [" 1 Kalo?? zz 힣힣 힣é", "k", hundred_texts[-2][1][5000:5300]]
    docs = documents(spark, enumerate(eval_texts))
    calibration = hundred.calibration

    actual_entropies = dict(
        collect_tuples(hundred.models.measure(docs), "row.doc_id", "result.entropy")
    )

    for n, row in enumerate(sorted(identify_languages(docs, hundred).collect())):
        ngrams = extract_ngrams(eval_texts[n])
        entropies = [
            statistics.fmean(-math.log(model(g)) for g in ngrams)
            for model in reference_models
        ]
        min_entropy, best_index = min(zip(entropies, range(100)))
        normalizer = sum(
            math.exp(calibration.sharpness * len(ngrams) ** 0.5 * (min_entropy - e))
            for e in entropies
        )
        excess = (min_entropy - calibration.typical[best_index]) / math.sqrt(
            1 + 200 / len(ngrams)
        )
        assert actual_entropies[n] == pytest.approx(entropies, abs=1e-9)
        assert (row.lang, row.rejected) == (
            sorted(MANY_LANGUAGES)[best_index],
            excess > calibration.tolerance,
        )
        assert (row.cross_entropy, row.score) == pytest.approx(
            (min_entropy, 1 / normalizer)
        )


def test_sharded_scoring_matches_broadcast_scoring(spark, hundred, monkeypatch):
    monkeypatch.setattr(lookups, "_LOT_ROWS", 40)
    rows = [
        (n, generate_text(8000 + n, 20, MANY_LANGUAGES[lang]))
        for n, lang in enumerate(MANY_LANGUAGES)
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_DOCS])
    sharded_models = replace(
        hundred, models=replace(hundred.models, broadcast_rows=100)
    )

    result_df = identify_languages(docs, sharded_models)

    assert "ArrowEvalPython" not in get_executed_plan(result_df)
    assert Counter(collect_tuples(result_df)) == Counter(
        collect_tuples(identify_languages(docs, hundred))
    )


def test_calibration_matches_reference():
    rng = random.Random(0)
    labels = [rng.choice([0, 0, 1]) for _ in range(200)] + [2]
    lengths = [rng.randint(1, 900) for _ in labels]
    entropies = [
        [rng.gauss(2 + n / 9 + (n != label) / 2, 0.2) for n in range(4)]
        for label in labels
    ]
    samples = list(zip(entropies, lengths, labels))

    calibration = calibrate(
        np.array(entropies), np.array(lengths), np.array(labels), 0.05
    )

    def penalized_log_likelihood(sharpness: float) -> float:
        sample_logits = (
            [sharpness * n**0.5 * (row[label] - e) for e in row]
            for row, n, label in samples
        )
        return (
            -sum(math.log(sum(map(math.exp, logits))) for logits in sample_logits)
            - sharpness
        )

    entropies_by_lang = (
        [row[label] for row, _, label in samples if n in (label, 3)] for n in range(4)
    )
    medians = list(map(statistics.median, entropies_by_lang))
    excesses = sorted(
        (row[label] - medians[label]) / math.sqrt(1 + 200 / n)
        for row, n, label in samples
    )
    assert calibration.typical == pytest.approx(medians)
    assert calibration.tolerance == pytest.approx(excesses[190] + 0.3 / math.sqrt(199))
    assert (
        SHARPNESS_GRID[0]
        < calibration.sharpness
        == max(SHARPNESS_GRID, key=penalized_log_likelihood)
        < SHARPNESS_GRID[-1]
    )


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    labels = list(LANGUAGES) * 100
    rows = [
        (n, generate_text(5000 + n, 5 + n, LANGUAGES[lang]))
        for n, lang in enumerate(labels)
    ]
    rows += [
        (1000 + n, generate_text(n, 30, "ki la mo nu re".split())) for n in range(20)
    ]

    predictions = sorted(identify_languages(documents(spark, rows), models).collect())

    known_rows = predictions[: len(labels)]
    unknown_rows = predictions[len(labels) :]
    assert (
        models.languages == tuple(LANGUAGES)
        and [row.lang for row in known_rows] == labels
    )
    assert sum(row.rejected for row in known_rows) <= 15 and all(
        row.rejected for row in unknown_rows
    )
    assert all(0.5 < row.score <= 1 for row in known_rows)


def test_model_trained_on_single_text_rejects_outliers(spark, models):
    rows = [(1, generate_text(1, 50, "жэюя")), (2, generate_text(2, 50, "жэюяшщцч"))]
    result_df = identify_languages(documents(spark, rows), models).orderBy("doc_id")
    assert collect_tuples(result_df, "lang", "rejected") == [
        ("cc", False),
        ("cc", True),
    ]


def test_save_and_load_preserves_predictions(spark, models, tmp_path):
    docs = documents(spark, [row[:2] for row in TRAINING_ROWS[-20:]])
    models.save(str(tmp_path))
    loaded_models = LanguageModels.load(spark, str(tmp_path))
    assert_same_rows(
        identify_languages(docs, loaded_models), identify_languages(docs, models)
    )


def test_only_texts_without_letters_are_undetermined(spark, models):
    rows = list(
        enumerate(["12 + 3 \u0301", "𝒁", *(text for _, text in EDGE_CASE_DOCS)])
    )

    predictions = sorted(identify_languages(documents(spark, rows), models).collect())

    for (_, text), row in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang in (LANGUAGES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row[2:] == (0, None, True)


def test_empty_training_set_yields_undetermined_predictions(spark):
    empty_df = documents(spark, [], "lang")
    models = train_language_models(empty_df)

    assert identify_languages(empty_df, models).collect() == []
    result_df = identify_languages(documents(spark, EDGE_CASE_DOCS), models)
    assert collect_tuples(result_df, "lang", "score") == [("und", 0)] * len(
        EDGE_CASE_DOCS
    )
