"""Integration tests for the named corpus queries and the pipeline on realistic documents."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from dataclasses import astuple
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCS, documents, lower_ascii
from tests.llm.test_credentials import find_strong_spans
from tests.llm.test_simhash import find_near_pairs, find_component_roots
from tests.support import assert_same_rows, run_sql, collect_tuples
from tripmart.llm import queries
from tripmart.llm.simhash import simhash
from tripmart.runtime import materialize


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(folder, table: str, column: str) -> dict:
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_duplicates", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_same_rows(query(spark, folder), run_sql(folder, statement).to_pylist())


def test_source_mix_samples_150_percent_of_corpus_size(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    budget = 1.5 * sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        budget
    )
    assert sum(row.taken for row in rows) == pytest.approx(budget, rel=0.01)


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    assert dict(
        collect_tuples(queries.simhash_groups(spark, folder), "doc_id", "fingerprint")
    ) == {
        doc_id: f"{simhash(text.encode()) % 2**64:016x}"
        for doc_id, text in texts.items()
    }


def test_secret_spans_counts_hashes_and_lists_strong_matches(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    for row in queries.secret_spans(spark, folder).collect():
        spans = sorted(
            find_strong_spans(texts.pop(row.doc_id)), key=lambda span: span[1]
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(s[0] for s in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
    assert not texts


def test_token_files_and_packed_pieces_match_tokenizer_output(spark, folder, plain_ids):
    texts = read_column_by_id(folder, "documents", "text")
    ids = {n: plain_ids(texts[n]) for n in sorted(texts)}
    *starts, total_tokens = accumulate(map(len, ids.values()), initial=0)

    pieces = queries.packed_sequences(spark, folder).collect()

    assert sorted(collect_tuples(queries.token_files(spark, folder))) == [
        (n, start, len(ids[n]), checksum(ids[n])) for n, start in zip(ids, starts)
    ]
    assert all(
        p.ids_crc32 == checksum(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.99 * 4096 * len({piece.sequence_id for piece in pieces})


def test_packed_conversations_reach_each_sequence_limit(spark, data_root):
    folder = data_root / "sf0.1"
    limits = np.array(astuple(queries.CONVERSATION_LIMITS))
    pieces = queries.packed_conversations(spark, str(folder)).collect()
    demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pieces])
    sequence_ids = np.array([piece.sequence_id for piece in pieces])

    usage = np.array(
        [
            demands[sequence_ids == sequence_id].sum(axis=0)
            for sequence_id in set(sequence_ids)
        ]
    )

    input_conv_ids = pq.read_table(folder / "conversations.parquet")[
        "conv_id"
    ].to_pylist()
    assert list(usage.max(axis=0)) == list(limits)
    assert {piece.conv_id for piece in pieces} == set(input_conv_ids)
    assert len(set(sequence_ids)) <= 1.03 * (demands.sum(axis=0) / limits).max()


def test_sentence_pieces_returns_token_counts_and_hashes(
    spark, folder, tokenizer_folder
):
    reference = SentencePieceProcessor(
        str(tokenizer_folder / queries.PIECE_VOCABULARY_FILE)
    )
    ids_by_doc = {
        n: reference.encode(t)
        for n, t in read_column_by_id(folder, "documents", "text").items()
    }

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(collect_tuples(queries.sentence_pieces(spark, folder))) == [
        (
            n,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(reference.decode(ids) or ""),
        )
        for n, ids in sorted(ids_by_doc.items())
    ]


def test_detects_languages_of_held_out_documents(spark, folder):
    labels = read_column_by_id(folder, "documents", "lang")
    held_out = queries.document_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_detects_held_out_toxic_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "toxic")
    # Deliberately flip the held-out labels so that any leakage into training hurts accuracy.
    corrupted_labels = [
        label ^ (zlib.crc32(b"%d" % n) % 5 == 0) for n, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    held_out = (
        queries.toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    )

    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] > 10 * (
        confusion_matrix[0, 1] + confusion_matrix[1, 0]
    )


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, folder, plain_ids
):
    stage_dfs = [queries.read_table(spark, folder)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    stage_rows = (
        Counter(collect_tuples(df, "doc_id", "text")) for df in stage_dfs[:-1]
    )
    raw, filtered, exact_deduped, near_deduped, mixed = stage_rows
    toxic_labels = read_column_by_id(folder, "labels", "toxic")

    assert all(
        before.dtypes == after.dtypes for before, after in pairwise(stage_dfs[:-1])
    )
    dropped = Counter(toxic_labels.get(doc_id) for doc_id, _ in raw - filtered)
    assert dropped[1] > 0.85 * sum(toxic_labels.values()) and dropped[0] < 0.02 * len(
        toxic_labels
    )
    assert set(exact_deduped) == set(
        {lower_ascii(text): (n, text) for n, text in sorted(filtered)}.values()
    )
    fingerprints = {
        doc: simhash(doc[1].encode()) for doc in sorted(exact_deduped, reverse=True)
    }
    roots = find_component_roots(
        fingerprints.values(), find_near_pairs(set(fingerprints.values()), 4)
    )
    canonical_docs = {
        roots[fingerprint]: doc for doc, fingerprint in fingerprints.items()
    }
    assert set(near_deduped) == set(canonical_docs.values()) < set(exact_deduped)
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    token_counts = Counter()
    for doc_id, length in collect_tuples(stage_dfs[-1], "doc_id", "length"):
        token_counts[doc_id] += length
    assert token_counts == {
        n: copies * len(plain_ids(text)) for (n, text), copies in mixed.items()
    }
    pieces = stage_dfs[-1].drop("ids", "loss_mask").collect()
    assert len(pieces) == len({(piece.sequence_id, piece.doc_id) for piece in pieces})
    assert len(pieces) == len(
        {(piece.doc_id, piece.copy, piece.start) for piece in pieces}
    )
    assert token_counts.total() > 0.99 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, tmp_path, monkeypatch, rows
):
    docs_df = documents(spark, [(*row, None) for row in rows], "source")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id", "INT(NULL) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", str(tmp_path), f"{tmp_path}/sequences"]
    )
    corpus_pipeline.main()

    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert all(len(sequence.ids) == 4 * 4096 for sequence in sequences)
    assert {s.doc_id for row in sequences for s in row.segments} == {
        n for n, _ in rows[2:]
    }
