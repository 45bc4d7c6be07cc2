"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Its result is materialized as Parquet in the cluster's shared directory before the next stage
reads it. Every stage except the last preserves its input columns. Null texts are treated as
empty, so they pass the toxicity filter and collapse to one row during exact deduplication.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import queries
from tripmart.llm.exact_dedup import drop_exact_duplicates
from tripmart.llm.packing import assemble_sequences
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.toxicity import drop_toxic
from tripmart.runtime import build_session, materialize_job, temporary_results


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.5 or more."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, queries.train_default_toxicity_model(docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_SIZE, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their id."""
    return queries.plan_default_mix(docs).take(docs, queries.MIX_BUDGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces, with their ids, into 4,096-token sequences.

    The ``copy`` column identifies which copy of a document each piece comes from. Copies of the
    same document never share a sequence.
    """
    return queries.pack_default_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialized pieces.

    Each stage's intermediate results are released once its output is materialized.
    """
    df = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize_job(spark, partial(stage, spark, df, sf_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    spark = build_session()
    with temporary_results(spark):
        pieces = run(spark, args.data)
        assemble_sequences(pieces, queries.SEQUENCE_LIMITS.tokens).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
