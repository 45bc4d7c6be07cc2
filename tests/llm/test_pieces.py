"""Parity tests for the BPE encoder and decoder against the sentencepiece library."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_DOCS,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_tuples
from tripmart.llm import queries, workers
from tripmart.llm.arrays import list_array, lengths_to_offsets
from tripmart.llm.piece_model import PieceModel
from tripmart.llm.pieces import (
    CheckedPieceModel,
    PieceMismatchError,
    PieceVocabulary,
    audit_pieces,
    decode_pieces,
    encode_pieces,
)


def encode_proto_field(field_number: int, value: bytes) -> bytes:
    """Encode a length-delimited protobuf field (a string or embedded message)."""
    size, header = len(value), [field_number << 3 | 2]
    while size >= 0x80:
        size, header = size >> 7, [*header, size & 0x7F | 0x80]
    return bytes([*header, size]) + value


MARKERS = ["<a>", "<a>>", "a><", "▁<b>", "\n", "\n\n", "e▁a", "🙂="]

# Serialized settings that override a model's own when appended to its file.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVES_SPACES = b"\x1a\x02\x20\x01"
NO_WHITESPACE_ESCAPING = b"\x1a\x02\x28\x00"
UNIGRAM = b"\x12\x02\x18\x01"
UNUSED_PIECE = encode_proto_field(1, encode_proto_field(1, b"<unused>") + b"\x18\x05")
USER_DEFINED = b"".join(
    encode_proto_field(1, encode_proto_field(1, marker.encode()) + b"\x18\x04")
    for marker in MARKERS
)
NFKC = encode_proto_field(
    3,
    SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", add_dummy_prefix=True, escape_whitespaces=True
    ).serialized_normalizer_spec(),
)
VARIANTS = {
    "as it is": b"",
    "no dummy prefix": NO_DUMMY_PREFIX,
    "removes spaces": REMOVES_SPACES + NO_DUMMY_PREFIX,
    "user-defined pieces": USER_DEFINED,
    "all rules": USER_DEFINED + NFKC + REMOVES_SPACES,
    "no byte pieces": b"",
    "all rules, no byte pieces": USER_DEFINED + NFKC + REMOVES_SPACES,
}


@pytest.fixture(scope="module")
def serialized(tokenizer_folder) -> bytes:
    return (tokenizer_folder / queries.PIECE_VOCABULARY_FILE).read_bytes()


@pytest.fixture(scope="module", params=list(VARIANTS))
def both(request, serialized) -> tuple[PieceModel, SentencePieceProcessor]:
    serialized += VARIANTS[request.param]
    if "no byte pieces" in request.param:
        first, last = (serialized.index(piece) - 4 for piece in (b"<0x00>", b"<0xFF>"))
        no_byte_fallback = b"\x12\x03\x98\x02\x00"
        serialized = serialized[:first] + serialized[last + 17 :] + no_byte_fallback
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    return list_array(*model.encode(pa.array(texts))).to_pylist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("the an▁\n=-.1é漢🙂\U000e0001", max_size=200), min_size=1
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(both, texts):
    assert encode_texts(both[0], texts) == both[1].encode(texts)


def test_user_defined_symbols_and_normalization_match_sentencepiece(both):
    rng = random.Random(0)
    parts = [*MARKERS, " ", " ", "<", ">", "<b>", "the", "Ａ", "ﬁ", "①", "𠮷"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    expected = both[1].encode(texts)

    assert encode_texts(both[0], texts) == expected
    decoded = both[0].decode(*both[0].encode(pa.array(texts)))
    assert decoded.to_pylist() == [both[1].decode(ids) or "" for ids in expected]


def test_encoding_matches_sentencepiece_across_segment_lengths(both):
    letters = generate_text(0, 3000).replace(" ", "")
    texts = [run[:n] for run in (letters, " " * 300, "=" * 300) for n in range(300)]
    texts += [*EDGE_CASE_TEXTS, letters]
    assert encode_texts(both[0], texts) == both[1].encode(texts)


def test_chunked_encoding_matches_sentencepiece(both, monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 7)
    for text in [*EDGE_CASE_TEXTS, generate_text(1, 100)]:
        assert encode_texts(both[0], [text]) == both[1].encode([text])


def test_decoding_matches_sentencepiece_for_random_ids(both):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        3 + 0x20,
        3 + 0xC3,
        3 + 0xA9,
        3 + 0xE2,
        3 + 0x96,
        3 + 0x81,
        259,
        261,
        28705,
    ]
    for _ in range(300):
        last_ids = range(both[1].vocab_size())[-len(MARKERS) :]
        candidate_ids = rng.sample(edge_case_ids, 4) + [
            rng.randrange(30_000),
            rng.choice(last_ids),
        ]
        rows = [
            rng.choices(candidate_ids, k=rng.randrange(6))
            for _ in range(rng.randint(1, 3))
        ]
        ids = np.array(sum(rows, []), np.int32)
        offsets = lengths_to_offsets(list(map(len, rows)))
        assert both[0].decode(ids, offsets).to_pylist() == [
            both[1].decode(r) or "" for r in rows
        ]


@pytest.mark.parametrize("setting", [NO_WHITESPACE_ESCAPING, UNUSED_PIECE, UNIGRAM])
def test_rejects_models_unsupported_by_bpe_merging(serialized, setting):
    with pytest.raises(ValueError, match="merging"):
        PieceModel(serialized + setting)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_DOCS, *enumerate(EDGE_CASE_TEXTS)], []], ids=["odd", "empty"]
)
def test_encodes_and_decodes_all_rows_without_hash_shuffle(
    spark, piece_vocabulary, serialized, rows
):
    reference = SentencePieceProcessor(model_proto=serialized)
    docs_df = documents(spark, rows)

    decoded_df = decode_pieces(
        encode_pieces(docs_df, piece_vocabulary, False), piece_vocabulary, False
    )

    assert Counter(
        (n, tuple(ids), text) for n, ids, text in collect_tuples(decoded_df)
    ) == Counter(
        (n, tuple(reference.encode(text or "")), (text or "").replace("▁", " "))
        for n, text in rows
    )
    assert "hashpartitioning" not in get_executed_plan(decoded_df)


def test_handles_invalid_utf8_and_invalid_token_ids(spark, piece_vocabulary):
    # Deliberately invalid input: a non-UTF-8 byte, and null or out-of-vocabulary token IDs.
    text_df = spark.sql("SELECT 0 AS doc_id, STRING(X'61FF') AS text")
    id_rows = enumerate([None, [261, None], [261, 32_000], [-1], [], [1, 261, 2]], 1)
    ids_df = spark.createDataFrame(list(id_rows), "doc_id int, ids array<int>")

    decoded_df = decode_pieces(
        encode_pieces(text_df, piece_vocabulary).union(ids_df), piece_vocabulary
    )

    assert [row.text for row in sorted(decoded_df.collect())] == [
        "a�",
        *[None] * 4,
        "",
        "t",
    ]


def test_checked_model_raises_on_sentencepiece_mismatch(serialized):
    model = CheckedPieceModel(serialized)
    assert (
        model.decode(*model.encode(pa.array(EDGE_CASE_TEXTS[3:]))).to_pylist()
        == EDGE_CASE_TEXTS[3:]
    )

    # Deliberately corrupt the model: reverse the merge order and shift the surface forms.
    model._merges._turns[:-1] *= -1
    model.surfaces = model.surfaces[1:]

    with pytest.raises(PieceMismatchError, match="sentencepiece encodes a row as"):
        model.encode(pa.array([generate_text(0, 200)]))
    with pytest.raises(PieceMismatchError, match="sentencepiece decodes a row as"):
        model.decode(np.array([300]), np.array([0, 1]))


def test_model_with_all_rules_passes_validation_on_corpus(spark, serialized, tmp_path):
    path = tmp_path / "rules.model"
    rows = [*EDGE_CASE_DOCS, *enumerate(EDGE_CASE_TEXTS + MARKERS)]
    path.write_bytes(serialized + VARIANTS["all rules"])
    reference = SentencePieceProcessor(str(path))
    vocabulary = PieceVocabulary.load(spark, path)
    docs_df = documents(spark, rows)

    decoded_df = decode_pieces(encode_pieces(docs_df, vocabulary), vocabulary)

    assert Counter(
        (n, tuple(ids)) for n, ids, _ in collect_tuples(decoded_df)
    ) == Counter((n, tuple(reference.encode(text or ""))) for n, text in rows)
    assert Counter(collect_tuples(audit_pieces(docs_df, vocabulary))) == Counter(
        (n, True) for n, _ in rows
    )
    assert audit_pieces(documents(spark, []), vocabulary).isEmpty()


def test_audit_detects_incorrect_segmentation(serialized):
    model = CheckedPieceModel(serialized)
    # Deliberately corrupt the model so that every character becomes a separate segment.
    model._merges._joins[:] = False

    assert model.agrees(pa.array(["", "the", "漢"])).to_pylist() == [True, False, True]
