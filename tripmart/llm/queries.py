"""Named queries that run each corpus operator with its production parameters.

Each query takes ``(spark, data_dir)``. The directory holds the Parquet tables ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, toxic), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding, label). Queries return hashes instead of texts and token ids.
"""

from __future__ import annotations

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tripmart.llm.byte_vocabulary import ByteVocabulary
from tripmart.llm.credentials import find_secrets
from tripmart.llm.exact_dedup import find_exact_duplicates
from tripmart.llm.hard_negatives import ScoreBand, mine_hard_negatives
from tripmart.llm.language_id import identify_languages, train_language_models
from tripmart.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from tripmart.llm.packing import SequenceLimits, pack_conversations, pack_examples
from tripmart.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces
from tripmart.llm.simhash import find_near_duplicates
from tripmart.llm.substring_dedup import remove_repeated_passages
from tripmart.llm.text import words
from tripmart.llm.token_alignment import (
    align_tokens,
    count_linked_pairs,
    score_links,
    format_alignment,
)
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.tokenizing import ID_TYPE, Vocabulary
from tripmart.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tripmart.llm.workers import small_batches
from tripmart.runtime import materialize, work_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHINGLE_SIZE = 4
MAX_BIT_DISTANCE = 4
PASSAGE_WORDS = 35
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)
CONVERSATION_LIMITS = SequenceLimits(tokens=4096, segments=5, loss_tokens=3072)
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
POSITIVES = 5
NEGATIVES = 10
HARD_NEGATIVE_BAND = ScoreBand(Fraction(30, 100), Fraction(90, 100))


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def load_default_vocabulary(
    spark: SparkSession, directory: str | None = None
) -> Vocabulary:
    return Vocabulary.load(spark, tokenizer_path(VOCABULARY_FILE, directory), END_ID)


def plan_default_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_REPEATS
    )


def train_default_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the 20% holdout set used for evaluation."""
    return train_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def pack_default_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, returning each piece with its ``ids`` and their checksum."""
    pieces = pack_examples(
        docs, load_default_vocabulary(docs.sparkSession), SEQUENCE_LIMITS
    )
    document_cols = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    sequence_cols = ("sequence_id", "offset", "loss_tokens", "copy")
    return pieces.select(*document_cols, *sequence_cols, "ids", "loss_mask")


def mine_default_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Mine 10 hard negatives for each of the top 5 positives of every 100th vector."""
    return mine_hard_negatives(
        vectors, col("vec_id") % 100 == 0, POSITIVES, NEGATIVES, HARD_NEGATIVE_BAND
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix sized at 150% of the corpus."""
    return plan_default_mix(read_table(spark, data_dir)).shares(MIX_BUDGET)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS text_sha256
    FROM documents
)
WINDOW same AS (PARTITION BY text_sha256)
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir), SHINGLE_SIZE, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts, a hash of strong matches, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: ~span["linked"])), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages, returning per-document word counts and a hash of the kept words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir), PASSAGE_WORDS)
    digest = sha2(array_join(words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


REPEATED_PASSAGES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND {PASSAGE_WORDS - 1} FOLLOWING
    )
), repeats AS (
    SELECT doc, word, place,
           size = {PASSAGE_WORDS} AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), kept AS (
    SELECT doc, word, place FROM repeats
    QUALIFY NOT bool_or(repeated) OVER (
        PARTITION BY doc ORDER BY place ROWS {PASSAGE_WORDS - 1} PRECEDING
    )
), joined AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN joined USING (doc)
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and summarize each document."""
    output_dir = work_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir), load_default_vocabulary(spark), output_dir
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token sequences."""
    return pack_default_pieces(read_table(spark, data_dir)).drop("ids", "loss_mask")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each conversation in the packed instruction-tuning sequences.

    Only assistant turns contribute to the loss. Each sequence has limits on tokens, conversations
    and loss tokens, so that training steps have roughly equal compute cost and loss weight.
    """
    turns = read_table(spark, data_dir, "conversations")
    pieces = pack_conversations(
        turns, load_default_vocabulary(spark), CONVERSATION_LIMITS
    )
    checksums = {f"{name}_crc32": crc32(name) for name in ("ids", "loss_mask")}
    return pieces.withColumns(checksums).drop("copy", "ids", "loss_mask")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the ids from training."""
    docs = read_table(spark, data_dir)
    is_holdout = _fold_id(4) == 2
    models = train_language_models(docs.filter(~is_holdout))
    return identify_languages(docs, models).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant passages."""
    docs = read_table(spark, data_dir)
    model = train_default_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alignment between each document's byte-level and SentencePiece tokens."""
    aligned = align_tokens(
        read_table(spark, data_dir),
        ByteVocabulary.load(spark, tokenizer_path(BYTE_VOCABULARY_FILE)),
        PieceVocabulary.load(spark, tokenizer_path(PIECE_VOCABULARY_FILE)),
    )
    digest = when(col("n_groups") > 0, sha2(format_alignment(), 256)).otherwise("")
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    with small_batches(spark):
        materialized = materialize(aligned, compression="zstd")
        scored = score_links(materialized, count_linked_pairs(materialized))
        return materialize(
            scored.select("doc_id", *count_cols, digest.alias("groups_sha256"))
        )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    vocabulary = PieceVocabulary.load(spark, tokenizer_path(PIECE_VOCABULARY_FILE))
    decoded = decode_pieces(
        encode_pieces(read_table(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(5) == 0
