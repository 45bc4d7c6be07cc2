"""Test each toxicity model stage against a Python reference, and predictions on unseen texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCS, documents, get_executed_plan, generate_text
from tests.support import assert_same_rows, df_from_tuples, collect_tuples
from tripmart.llm.toxic_examples import build_weighted_examples
from tripmart.llm.toxicity import (
    MaximalSegmentFinder,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tripmart.llm.word_features import Words

# Synthetic insults used as test data.
INSULTS = ["grumblewort", "grumblesnag", "fizzgog", "Snarkle"]
TOXIC_PHRASE = "go boil your wretched turnips"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, num_words: int = 100, num_insults: int = 3) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for pos in rng.sample(range(num_words), num_insults):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = generate_text(seed + pos, rng.randrange(3)).split()
    return " ".join(words)


def train_model(spark, examples: list[tuple[str, int]], **kwargs):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = df_from_tuples(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    return train_toxicity_model(docs, labels, **kwargs)


def score_texts(spark, model, texts: list[str]) -> list:
    return sorted(score_toxicity(documents(spark, enumerate(texts)), model).collect())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 100))
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)]
    duplicate_ids = range(1000, 1200)
    rows += [
        *((n, f"{generate_toxic_text(1)} innocent bystander") for n in duplicate_ids),
        *EDGE_CASE_DOCS,
    ]
    labels += [
        *((n, 1) for n in duplicate_ids),
        (0, 0),
        (None, 1),
        (9002, 0),
        (9003, None),
        (9001, 0),
    ]
    return train_toxicity_model(
        documents(spark, rows), df_from_tuples(spark, LABELS_SCHEMA, labels)
    )


def reference_maximal_segments(scores: list[float], low: int, high: int) -> list[tuple]:
    positive_indices = [pos for pos in range(low, high) if scores[pos] > 0]
    if not positive_indices:
        return []
    spans = [(a, b + 1) for a in positive_indices for b in positive_indices if a <= b]
    start, end = max(spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]))
    before = reference_maximal_segments(scores, low, start)
    after = reference_maximal_segments(scores, end, high)
    return [*before, (start, end, sum(scores[start:end])), *after]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    finder = MaximalSegmentFinder()
    for pos, score in enumerate(scores):
        finder.add(score, pos, pos + 1)
    assert finder.segments() == reference_maximal_segments(scores, 0, len(scores))


def extract_features(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in range(4, 8) if len(word) >= length),
    ]


def reference_weights(examples: list[tuple[str, int]]) -> list[list[float]]:
    words_by_doc = [text.lower().split() for text, _ in examples]
    class_sizes = Counter(y for _, y in examples)
    shingles_by_doc = [
        [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
        for words in words_by_doc
    ]
    doc_freq = Counter(
        (s, label)
        for shingles, (_, label) in zip(shingles_by_doc, examples)
        for s in set(shingles)
    )

    def smooth(values: list[int], outer_agg, inner_agg) -> list[int]:
        width = min(15, len(values))
        windows = [
            inner_agg(values[n : n + width]) for n in range(len(values) - width + 1)
        ]
        return [
            outer_agg(windows[max(n - width + 1, 0) : n + 1])
            for n in range(len(values))
        ]

    def is_repeated_toxic_shingle(s) -> bool:
        return (
            doc_freq[s, 0] + doc_freq[s, 1] > 1
            and doc_freq[s, 1] / class_sizes[1] >= 4 * doc_freq[s, 0] / class_sizes[0]
        )

    weights = []
    for words, shingles in zip(words_by_doc, shingles_by_doc):
        shingles_by_word = [shingles[max(n - 4, 0) : n + 1] for n in range(len(words))]
        copy_counts = [
            max((doc_freq[s, 0] + doc_freq[s, 1] for s in window), default=1)
            for window in shingles_by_word
        ]
        divisors = smooth(smooth(copy_counts, min, max), max, min)
        if (
            sum(
                any(map(is_repeated_toxic_shingle, window))
                for window in shingles_by_word
            )
            <= len(words) / 2
        ):
            divisors = map(min, copy_counts, divisors)
        weights.append([1 / divisor for divisor in divisors])
    return weights


def reference_lexicon(
    weighted_examples: list[tuple[str, int, list[float]]],
) -> tuple[dict[str, float], float]:
    counts = defaultdict(lambda: [0.0, 0.0])
    totals = [0.0, 0.0]
    for text, label, weights in weighted_examples:
        for word, weight in dict(sorted(zip(text.lower().split(), weights))).items():
            totals[label] += weight
            for feature in extract_features(word):
                counts[feature][label] += weight

    def log_odds(observed) -> float:
        clean, toxic = (
            (n + total / sum(totals)) / total for n, total in zip(observed, totals)
        )
        return math.log(toxic / clean)

    def deviance(observed) -> float:
        expected = (sum(observed) * total / sum(totals) for total in totals)
        return 2 * sum(
            n * math.log(n / mean) for n, mean in zip(observed, expected) if n
        )

    feature_scores = {
        feature: log_odds(observed)
        for feature, observed in counts.items()
        if observed[1] >= 3 and log_odds(observed) >= 2 and deviance(observed) >= 20
    }
    background_counts = [
        totals[y] - sum(counts[f][y] for f in feature_scores if f[-1] != "-")
        for y in (0, 1)
    ]
    return feature_scores, min(log_odds(background_counts), -0.005)


def reference_segments(
    text: str, feature_scores: dict[str, float], default_score: float
) -> list[tuple]:
    words = list(re.finditer(r"\w+", text.lower()))
    scores = [
        max(feature_scores.get(f, default_score) for f in extract_features(word[0]))
        for word in words
    ]
    segments = reference_maximal_segments(scores, 0, len(scores))
    return [
        (words[start].start(), words[end - 1].end(), total)
        for start, end, total in segments
    ]


def test_lexicon_null_distribution_passages_and_scores_match_reference(spark):
    footer = generate_text(-1, 20)
    insult_counts = [3 if n % 3 == 0 else int(n % 20 == 1) for n in range(150)]
    examples = [
        (generate_toxic_text(n, 40, count), count // 3)
        for n, count in enumerate(insult_counts)
    ]
    examples = [
        (f"{text} {footer}" if n % 2 else text, y)
        for n, (text, y) in enumerate(examples)
    ]
    examples += [
        (apply_random_edits(generate_toxic_text(500, 60), n, 2), 1) for n in range(12)
    ] + [("so short", 0)]
    examples = list(dict(examples).items())
    weighted_examples = [
        (*example, weights)
        for example, weights in zip(examples, reference_weights(examples))
    ]

    def assign_fold(text: str) -> int:
        return ((xxhash.xxh64_intdigest(text, 42) + 2**63) % 2**64 - 2**63) % 5

    lexicons = [
        reference_lexicon([e for e in weighted_examples if assign_fold(e[0]) != n])
        for n in range(6)
    ]
    out_of_fold = []
    for text, y, weights in weighted_examples:
        segments = reference_segments(text, *lexicons[assign_fold(text)])
        out_of_fold.append(
            (
                y,
                sum(weights) / len(weights),
                len(weights),
                [score for *_, score in segments],
            )
        )
    clean_stats = [
        (weight, (n, len(s), sum(s) - 2 * len(s)))
        for y, weight, n, s in out_of_fold
        if not y
    ]
    mean_weight = sum(weight for weight, _ in clean_stats) / len(clean_stats)
    num_words, num_segments, excess_score = (
        sum(w * x[n] for w, x in clean_stats) / mean_weight + 1 for n in range(3)
    )

    def e_value(score: float, length: int) -> float:
        return (
            length
            * num_segments
            / num_words
            * math.exp(-num_segments / excess_score * (score - 2))
        )

    def evidence(scores: list[float], length: int) -> float:
        return math.log1p(
            sum(max(-math.log(e_value(score, length)), 0) for score in scores)
        )

    model = train_model(spark, examples, broadcast_rows=0)

    def predict_probability(value: float) -> float:
        return 1 / (1 + math.exp(-model.intercept - model.slope * value))

    actual_scores = {
        key % 2**64: scores for key, scores in collect_tuples(model.lexicon.marked)
    }
    for index, (feature_scores, default_score) in enumerate(lexicons):
        feature_rows = {f: len(f) - 4 if f[-1] == "-" else 0 for f in feature_scores}
        expected_scores = {
            int(Words(pa.array([f])).features[feature_rows[f], 0]): feature_scores[f]
            for f in feature_scores
        }
        assert {
            key: s[index] for key, s in actual_scores.items() if s[index]
        } == pytest.approx(expected_scores)
        assert (
            model.lexicon.otherwise[index] == pytest.approx(default_score)
            and len(expected_scores) > 10
        )

    scale = len(out_of_fold) / sum(weight for _, weight, *_ in out_of_fold)
    points = [
        (round(evidence(scores, n), 2), y, weight * scale)
        for y, weight, n, scores in out_of_fold
    ]
    gradient = [
        sum(w * (predict_probability(x) - y) * x**power for x, y, w in points)
        for power in (0, 1)
    ]
    prior_gradient = [0.1 * (-3 - model.intercept), 0.1 * (1.5 - model.slope)]
    assert gradient == pytest.approx(prior_gradient, abs=1e-5) and num_segments > 3

    unseen_texts = [generate_toxic_text(900 + n, 30 + 20 * n, n % 6) for n in range(24)]
    for text, row in zip(
        unseen_texts, score_texts(spark, model, unseen_texts), strict=True
    ):
        segments, length = reference_segments(text, *lexicons[-1]), len(text.split())
        candidates = [
            (*segment, -math.expm1(-e_value(segment[2], length)))
            for segment in segments
        ]
        significant = [
            pytest.approx(passage, 1e-4) for passage in candidates if passage[3] <= 0.05
        ]
        assert list(map(tuple, row.passages)) == significant
        assert row.score == pytest.approx(
            predict_probability(evidence([s for *_, s in segments], length))
        )


def test_drops_unseen_toxic_texts_and_keeps_clean_texts(spark, model):
    clean_rows = [(n, generate_text(n, n % 300)) for n in range(2000, 2200)]
    clean_rows += [
        (1, "an innocent bystander, innocent and a bystander"),
        *EDGE_CASE_DOCS,
    ]
    docs = documents(
        spark, [*clean_rows, *((n, generate_toxic_text(n)) for n in range(3000, 3100))]
    )

    filtered_docs = drop_toxic(docs, model)

    assert (
        filtered_docs.dtypes == docs.dtypes
        and get_executed_plan(filtered_docs).count("ArrowEvalPython") == 1
    )
    assert Counter(collect_tuples(filtered_docs, "doc_id", "text")) == Counter(
        clean_rows
    )


def test_lexicon_ignores_near_duplicates_but_learns_recurring_toxic_phrase(spark):
    original = f"harmless {generate_toxic_text(2)} onlooker {generate_text(3, 9)}"
    examples = [
        (
            generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 100),
            int(n % 5 == 0),
        )
        for n in range(10, 510)
    ]
    examples += [
        (apply_random_edits(original, n, 3), int(n % 100 != 1))
        for n in range(4000, 5000)
    ]
    examples += [
        (f"{generate_text(n, 50)} {TOXIC_PHRASE} {generate_text(2 * n, 50)}", 1)
        for n in range(600, 630)
    ]
    model = train_model(spark, examples)

    clean_text = " ".join(
        word for word in generate_toxic_text(2).split() if word not in INSULTS
    )
    duplicate_row, phrase_row = score_texts(
        spark, model, [f"harmless onlooker {clean_text}", TOXIC_PHRASE]
    )
    assert (
        duplicate_row.passages == []
        and duplicate_row.score < 0.1
        and phrase_row.score > 0.5
    )


@pytest.mark.parametrize(("words", "header"), [(30, 0), (6, 40)])
def test_comments_sharing_boilerplate_are_not_treated_as_duplicates(
    spark, words, header
):
    def make_page(n: int) -> str:
        comment = (
            generate_toxic_text(n, words) if n % 5 == 0 else generate_text(n, words)
        )
        return f"{generate_text(-7000, header)} {comment} {generate_text(-7001, 300)}"

    model = train_model(spark, [(make_page(n), int(n % 5 == 0)) for n in range(500)])

    scored_rows = score_texts(spark, model, [make_page(1000 + n) for n in range(200)])
    assert [row.score >= 0.5 for row in scored_rows] == [n % 5 == 0 for n in range(200)]


def test_sampling_keeps_minority_class_and_reweights_majority_class(spark):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(1000)])
    labels = df_from_tuples(
        spark, LABELS_SCHEMA, [(n, int(n < 20)) for n in range(1000)]
    )

    examples = build_weighted_examples(
        docs, labels, max_examples=69, broadcast_rows=1000
    )

    assert Counter(collect_tuples(examples, "toxic", "weight")) == {
        (1, 1): 20,
        (0, 20): 49,
    }


def test_lexicon_join_fallback_matches_broadcast_lookup(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCS,
            *((n, generate_toxic_text(n, 50, n % 4)) for n in range(100)),
        ],
    )
    join_model = replace(model, lexicon=replace(model.lexicon, broadcast_rows=1))

    filtered_docs = drop_toxic(docs, join_model)

    assert "ArrowEvalPython" not in get_executed_plan(filtered_docs)
    assert_same_rows(filtered_docs, drop_toxic(docs, model))


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    texts = [generate_toxic_text(n, 50, n % 4) for n in range(8)]
    model.save(str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert score_texts(spark, loaded, texts) == score_texts(spark, model, texts)


def test_finds_all_passages_in_long_text_including_unseen_inflections(spark, model):
    passages = ["FIZZGOGS, é grumblewort", "snarkled ka grumbleface lo fizzgog"]
    text = f"𝒁 {generate_text(1, 9000)} {passages[0]} {generate_text(2, 9000)} {passages[1]}"

    long_row, null_row, empty_row = score_texts(spark, model, [text, None, ""])

    assert [
        text[passage.start : passage.end] for passage in long_row.passages
    ] == passages
    assert (
        long_row.score > 0.5
        and long_row.passages[1].p_value < long_row.passages[0].p_value < 0.05
    )
    assert 0 < null_row.score == empty_row.score < 0.1 and empty_row.passages == []


@pytest.mark.parametrize("labels", [[], [(9002, 0)]], ids=["no labels", "one class"])
def test_model_trained_without_toxic_examples_drops_nothing(spark, labels):
    docs = documents(spark, EDGE_CASE_DOCS)
    model = train_toxicity_model(docs, df_from_tuples(spark, LABELS_SCHEMA, labels))

    assert drop_toxic(docs, model).count() == len(EDGE_CASE_DOCS)
    assert score_toxicity(docs.limit(0), model).collect() == []
