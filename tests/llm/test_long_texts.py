"""Test that processing long texts in chunks preserves results and keeps memory usage bounded."""

from __future__ import annotations

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tripmart.llm import kneser_ney, simhash, workers
from tripmart.llm.toxicity import LexiconScanner
from tripmart.llm.word_features import CompactWords, Words

# A nonsense word used as a placeholder for a toxic term.
INSULT = "fizzgog"
LONG_TEXT = f"{generate_text(1, 300)} {INSULT}, é {INSULT}\n{generate_text(2, 9)} {INSULT} 漢字。{generate_text(3, 700)} "


def scan_for_insults(texts: pa.Array) -> pa.Array:
    key = Words(pa.array([INSULT])).features[0].view(np.int64)
    scanner = LexiconScanner([-0.1], pa.table({"key": key, "scores": [[3.0]]}))
    return scanner(pa.record_batch({"text": texts, "edition": [0]}))


def measure_entropies(texts: pa.Array) -> pa.Array:
    ngrams = np.concatenate(
        [chunk for chunk, _ in kneser_ney.iter_ngram_chunks(pa.array([LONG_TEXT]))]
    )
    keys = np.unique(kneser_ney._keys(ngrams)).view(np.int64)
    weights = pa.table(
        {"key": keys, "language": keys % 3, "weight": keys % 1_000_003 * 9973}
    )
    return kneser_ney.Scorer(weights)(pa.record_batch({"text": texts}))


OPERATORS = {
    "simhash": partial(simhash._compute_simhashes, 4),
    "single words": partial(simhash._compute_simhashes, 1),
    "language": measure_entropies,
    "toxicity": scan_for_insults,
}


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("portion_bytes", [1, 50])
def test_chunking_preserves_operator_results(monkeypatch, operator, portion_bytes):
    texts = [
        pa.array([text])
        for text in (LONG_TEXT[1200:1800], "two words", "", *EDGE_CASE_TEXTS)
    ]
    expected = [OPERATORS[operator](text).to_pylist() for text in texts]

    monkeypatch.setattr(workers, "SLICE_BYTES", portion_bytes)

    assert [OPERATORS[operator](text).to_pylist() for text in texts] == expected


def test_chunking_preserves_token_ids(monkeypatch, vocabulary, plain_ids):
    monkeypatch.setattr(workers, "SLICE_BYTES", 100)
    for text in (LONG_TEXT, *EDGE_CASE_TEXTS):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_chunking_preserves_word_features(monkeypatch):
    expected = Words(pa.array([LONG_TEXT]))
    monkeypatch.setattr(workers, "SLICE_BYTES", 100)

    merged = CompactWords.of(pa.array([LONG_TEXT]))

    assert merged.features.shape == expected.features.shape
    assert (
        merged.features[:, merged.kinds] == expected.features[:, expected.kinds]
    ).all()


@pytest.mark.parametrize("operator", OPERATORS)
def test_peak_memory_does_not_scale_with_text_length(monkeypatch, operator):
    monkeypatch.setattr(workers, "SLICE_BYTES", 2**15)

    def measure_peak_memory(num_repeats: int) -> int:
        text = pa.array([LONG_TEXT * num_repeats])
        tracemalloc.start()
        try:
            OPERATORS[operator](text)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    OPERATORS[operator](pa.array([LONG_TEXT]))
    assert measure_peak_memory(200) < 1.2 * measure_peak_memory(20)
