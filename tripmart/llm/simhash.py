"""Near-duplicate detection using SimHash and a deletion-variant index.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Each distinct fingerprint is therefore indexed by its exact
segments and by their single-bit wildcard variants. An equi-join on these variants finds candidates
that include every near-duplicate pair, and a popcount verifies them. Duplicate groups are the
connected components of the verified edges.

A text with no words has fingerprint zero and is matched like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    struct,
    xxhash64,
)

from tripmart.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from tripmart.llm.components import connected_components, reduce_to_star_edges
from tripmart.llm.workers import (
    WHITE_SPACE,
    iter_text_chunks,
    ship_library,
    make_text_udf,
)
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize

SHINGLE_SIZE = 4
MAX_DISTANCE = 4
SEED = 42
TILE_SIZE = 1024

_PAIRS_PER_BATCH = 2**20


def simhash(text: bytes | Iterable[bytes], shingle_words: int = SHINGLE_SIZE) -> int:
    """Return the bitwise strict majority of a text's XXH64 shingle hashes as a signed long.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than one
    shingle is hashed as a single shingle. Long texts can be passed as chunks split on word
    boundaries; only the running counts and trailing words are carried between chunks.
    """
    bit_counts, num_shingles, words = 0, 0, []
    for chunk in [text] if isinstance(text, bytes) else text:
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        bits = _shingle_bits(words, shingle_words)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
        num_shingles = num_shingles + len(bits)
    if not num_shingles:
        bit_counts = _shingle_bits(words, len(words)).sum(axis=0)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``group_size`` per document.

    ``component_id`` is the smallest id reachable through edges with a Hamming distance of at most
    ``max_distance``. It is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row per duplicate group, the one with the smallest ``doc_id``, with all columns."""
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("group_size > 1")
        .groupBy("identity", (col("identity") == col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_docs = docs.select(struct("*").alias("doc"), _row_key())
    flagged_docs = join_lookup(keyed_docs, duplicate_keys, ["identity"], counts="count")
    deduplicated = flagged_docs.filter("leads IS NULL").select("doc")
    if not (repeated_leaders := duplicate_keys.filter("leads")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy("doc.text")
        )
        copies = join_lookup(
            keyed_docs, repeated_leaders, ["identity"], "left_semi", counts="count"
        )
        deduplicated = deduplicated.union(
            copies.withColumn("place", row_number).filter("place = 1").select("doc")
        )
    return deduplicated.select("doc.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (``high``, ``low``) edges that connect distinct near-duplicate fingerprints.

    The edges give the same connected components as the full set of near-duplicate pairs. The join
    operates on lists of fingerprints, so candidate pairs are never materialized as rows. Hot
    variants, those with more than ``tile_size`` fingerprints, are split on additional bits. Any
    that remain hot, such as large near-duplicate groups, are tiled and verified across tasks.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("Fingerprints differ by 0 to 64 bits")
    ship_library(fingerprints.sparkSession)
    index = _explode_variants(fingerprints, max_distance)
    if not (hot_variants := _find_hot_variants(index, tile_size)).isEmpty():
        index = _split_hot_variants(index, hot_variants, max_distance)
        hot_variants = _find_hot_variants(index, tile_size)
    index = join_lookup(index, hot_variants, ["variant"]).fillna({"strips": 1})

    def build_tiles(side: str, salt_col: str, replica_col: str) -> DataFrame:
        salted = index.filter(f"on_{side}").selectExpr(
            "variant",
            "fingerprint",
            f"pmod(hash(fingerprint), strips) AS {salt_col}",
            f"explode(sequence(0, strips - 1)) AS {replica_col}",
        )
        return salted.groupBy("variant", "x", "y").agg(
            collect_list("fingerprint").alias(side)
        )

    left = build_tiles("left", "x", "y")
    right = build_tiles("right", "y", "x")
    candidate_tiles = left.join(right.hint("merge"), ["variant", "x", "y"])
    verify = partial(_verify_candidate_edges, max_distance=max_distance)
    return candidate_tiles.select("left", "right").mapInArrow(
        verify, "high long, low long"
    )


def _row_key() -> Column:
    """Build a row key from ``doc_id`` and the text hash that sorts by id, nulls last."""
    id_is_null = isnull("doc_id").alias("missing")
    text_hash = xxhash64("text").alias("content")
    return struct(id_is_null, "doc_id", text_hash).alias("identity")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(_compute_simhashes, shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select(_row_key(), simhash_udf("text").alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("identity").alias("leader"), count("*").alias("copies")
        )
    )
    # Each fingerprint explodes into dozens of variants, so even a small table needs all cores.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        max(cores, len(distinct_fingerprints.inputFiles())), "fingerprint"
    )
    roots = connected_components(find_near_duplicate_edges(repartitioned, max_distance))
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    groups = materialize(
        with_roots.groupBy("root")
        .agg(
            F.min("leader").alias("leader"),
            F.sum("copies").alias("group_size"),
            count("*").alias("classes"),
        )
        .filter("group_size > 1")
    )
    labels = join_lookup(
        with_roots.drop("leader"), groups, ["root"], "inner", counts="classes"
    )
    labels = materialize(labels.select("fingerprint", "copies", "leader", "group_size"))
    return join_lookup(
        doc_fingerprints, labels, ["fingerprint"], counts="copies"
    ).selectExpr(
        "identity",
        "fingerprint",
        "coalesce(leader, identity) AS leader",
        "coalesce(group_size, 1) AS group_size",
    )


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    chunks = (
        chunk.cast(pa.binary()).to_pylist()
        for chunk in iter_text_chunks(texts, WHITE_SPACE)
    )
    encoded = [chain.from_iterable(chunks)] if len(texts) == 1 else next(chunks)
    return pa.array([simhash(text, shingle_words) for text in encoded], pa.int64())


def _shingle_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(shingle_words)), strict=False)
    )
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    return np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)


def _explode_variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and variant, flagged with the join sides it belongs to.

    A wildcard variant joins fingerprints with a 0 in the wildcard bit to those with a 1.
    Fingerprints with identical segments join once on the exact segment, not once per wildcard.
    """
    num_segments = max_distance // 2 + 1
    patterns = []
    for low, high in pairwise(64 * n // num_segments for n in range(num_segments + 1)):
        for wildcard in [0, *(1 << bit for bit in range(low, high) if max_distance)]:
            mask = (1 << high) - (1 << low) - wildcard
            patterns.append(
                f"named_struct('kept', {_bitmask_literal(mask)}, 'wildcard', {_bitmask_literal(wildcard)})"
            )
    masked = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(patterns)}))"
    )
    return masked.selectExpr(
        "fingerprint",
        "xxhash64(kept, fingerprint & kept) AS variant",
        "fingerprint & wildcard = 0 AS on_left",
        "fingerprint & wildcard = wildcard AS on_right",
    )


def _find_hot_variants(index: DataFrame, tile_size: int) -> DataFrame:
    num_salts = ceil(count("*") / tile_size).cast("int").alias("strips")
    return materialize(index.groupBy("variant").agg(num_salts).filter("strips > 1"))


def _split_hot_variants(
    index: DataFrame, hot_variants: DataFrame, max_distance: int
) -> DataFrame:
    """Split hot variants into more selective join keys.

    Every variant is hot once a corpus has billions of fingerprints. The bits are partitioned into
    ``max_distance + 1`` bands, so a near-duplicate pair matches exactly on at least one band.
    """
    bands = range(max_distance + 1)
    masks = (
        _bitmask_literal(sum(1 << bit for bit in range(band, 64, len(bands))))
        for band in bands
    )
    band_keys = ", ".join(
        f"xxhash64(variant, {mask}, fingerprint & {mask})" for mask in masks
    )
    return join_lookup(index, hot_variants, ["variant"]).selectExpr(
        "* EXCEPT (variant, strips)",
        f"explode(IF(strips IS NULL, array(variant), array({band_keys}))) AS variant",
    )


def _bitmask_literal(bits: int) -> str:
    """Format a 64-bit mask as a signed SQL long literal."""
    return f"{np.uint64(bits).view(np.int64)}L"


def _verify_candidate_edges(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        left, right = (side.flatten().to_numpy() for side in batch.columns)
        left_sizes, right_sizes = (
            side.value_lengths().to_numpy() for side in batch.columns
        )
        candidate_starts = np.repeat(lengths_to_offsets(right_sizes)[:-1], left_sizes)
        candidate_counts = np.repeat(right_sizes, left_sizes)
        for rows in bounded_slices(candidate_counts, _PAIRS_PER_BATCH):
            src = np.repeat(left[rows], candidate_counts[rows])
            dst = right[concat_ranges(candidate_starts[rows], candidate_counts[rows])]
            distance = np.bitwise_count((src ^ dst).view(np.uint64))
            is_match = (distance > 0) & (distance <= max_distance)
            yield pa.record_batch(
                list(reduce_to_star_edges(src[is_match], dst[is_match])),
                ["high", "low"],
            )
