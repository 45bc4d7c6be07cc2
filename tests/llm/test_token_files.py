"""Test tokenization against the reference tokenizer, and lossless block and file round trips."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text
from tests.support import assert_same_rows
from tripmart.llm import pfor
from tripmart.llm.token_files import TokenReader, read_token_files, write_token_files
from tripmart.llm.tokenizing import Encoder
from tripmart.runtime import session_setting

ROWS = [
    *((n * 7919 % 500, generate_text(n, n % 90)) for n in range(500)),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer_folder, file, by_word):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301\x00'sSΣİé1.🙂漢",
        "it",
        "<|endoftext|>",
        "ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts[7] = "the \x01 separator\x01 as text"
    texts[8] = texts[999] = f"{'a' * 23} {'a' * 24} {'a' * 25} {'1' * 13} {'1' * 14}"
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / file))
    encoder = Encoder(tokenizer.to_str(), cached_words=500)

    for start in range(0, len(texts), 300):
        batch = texts[start : start + 300]
        ids, lengths = encoder.encode(pa.array(batch))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
    assert encoder.by_word == by_word


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.integers(0, 70_000) | st.integers(0, 9),
        max_size=50,
    ),
    st.integers(1, 40),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trip_preserves_values(values, repeats, percentile):
    values = np.array(values * repeats, np.uint32)
    decoded = pfor.decode_blocks(*pfor.encode_blocks(values, percentile))
    assert np.array_equal(decoded[: len(values)], values)


@pytest.mark.parametrize(
    ("outlier", "high_bytes"), [(72_047, 1), (72_048, 2), (2**32 - 1, 4)]
)
def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width(
    outlier, high_bytes
):
    values = 70_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] = outlier
    encoded, _ = pfor.encode_blocks(values)
    assert encoded[:7] == (70_000).to_bytes(4, "little") + bytes([3, 2, high_bytes])
    assert len(encoded) == 7 + 3 * 16 + 2 * (1 + high_bytes)


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus") / "token files"
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_files(documents(spark, ROWS), vocabulary, str(folder))
    return folder


def test_round_trip_returns_complete_documents_in_id_order(spark, folder, plain_ids):
    # Simulate a partial file left by a task that failed mid-write.
    (folder / "tokens-0000000-lost.part").write_bytes(b"half a file")

    rows = read_token_files(spark, str(folder)).orderBy("start").collect()

    ids = [tuple(np.frombuffer(row.ids, "<u4")) for row in rows]
    assert len(list(folder.glob("*.pfor"))) > 1
    assert Counter(zip((row.doc_id for row in rows), ids)) == Counter(
        (doc_id, tuple(plain_ids(text))) for doc_id, text in ROWS
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *sorted_doc_ids]
    assert [row.start for row in rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )


def test_reader_supports_range_reads(folder):
    content = max(
        folder.glob("*.pfor"), key=lambda file: file.stat().st_size
    ).read_bytes()
    reader = TokenReader(pa.BufferReader(content))
    total = reader.doc_starts[-1]
    all_ids = reader.ids(0, total)

    assert len(content) < 2.5 * total
    for start, end in [
        (0, 0),
        (5, 6),
        (127, 129),
        (128, 256),
        (300, total),
        (total, total),
    ]:
        assert np.array_equal(reader.ids(start, end), all_ids[start:end])
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenReader(pa.BufferReader(content[:-1]))


def test_writer_rolls_over_at_target_file_size(spark, vocabulary, folder, tmp_path):
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 10):
        write_token_files(
            documents(spark, ROWS), vocabulary, str(tmp_path), file_bytes=5000
        )

    sizes = sorted(file.stat().st_size for file in tmp_path.glob("*.pfor"))
    assert len(sizes) > 12 and 5000 < sizes[len(sizes) // 2] <= sizes[-3] < 9000
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), read_token_files(spark, str(folder))
    )


def test_write_fails_if_corpus_exists(spark, vocabulary, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), vocabulary, str(folder))


def test_empty_table_round_trip(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
