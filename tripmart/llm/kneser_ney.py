"""Interpolated Kneser-Ney character 4-gram models, stored as a single weight table.

At each order, a character's probability is its lower-order probability times two factors: the
backoff weight of its context, if that context was seen, and a gain from its own count, if the
n-gram was seen. The table stores the logarithms of these factors. A text's log-probability is
therefore a sum of weights, so long texts can be scored chunk by chunk, using only the table rows
they need. Weights are fixed-point integers, so the result does not depend on summation order.

No n-grams are pruned, and estimation runs entirely in Spark. Texts are normalized to lowercase
letters, with each run of other characters collapsed into a single separator.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    rint,
    shiftrightunsigned,
)

from tripmart.llm.arrays import (
    SortedHashTable,
    distinct,
    encode_letters,
    list_array,
    mix64,
    sum_segments,
)
from tripmart.llm.lookups import MAX_BROADCAST_ROWS, Lookup
from tripmart.llm.text import null_to_empty
from tripmart.llm.workers import iter_text_chunks, ship_library, text_slices
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize

# An n-gram packs its character codes into one 64-bit integer, last character in the low bits.
ORDER = 4
_CODE_BITS = 16
UNSEEN_ENTROPY = _CODE_BITS * math.log(2)

_UNITS_PER_NAT = 2**34
_LANGUAGES_PER_SHARD = 8
_ENTROPIES_TYPE = "array<struct<entropy: double, language: long, characters: long>>"


@dataclass(frozen=True)
class CharacterModels:
    """Materialized ``weights`` (key, language, weight) for languages indexed from 0.

    Tables of up to ``broadcast_rows`` rows are broadcast. Larger ones are sharded by language, so
    a task loads only a few languages' weights, and only for the n-grams in its own texts.
    """

    weights: DataFrame
    languages: int
    broadcast_rows: int = MAX_BROADCAST_ROWS

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with a ``result`` array ordered by language, holding the ``entropy``
        in nats per character and the number of ``characters`` (0 for a text with no letters).
        """
        lookup = Lookup(
            self.weights.withColumn(
                "shard", expr(f"language DIV {_LANGUAGES_PER_SHARD}")
            ),
            _iter_lookup_keys,
            Scorer,
            _ENTROPIES_TYPE,
            shards=max(math.ceil(self.languages / _LANGUAGES_PER_SHARD), 1),
            broadcast_rows=self.broadcast_rows,
        )
        return lookup.apply(docs, {"text": null_to_empty("text")})


class Scorer:
    """Computes cross-entropies within a task, using a sorted hash table of weights per language."""

    def __init__(self, weights: pa.Table) -> None:
        keys, languages, values = (
            weights[n].to_numpy() for n in ("key", "language", "weight")
        )
        hashes = mix64(keys.view(np.uint64))
        sort_order = np.argsort(languages, kind="stable")
        self._languages, starts = np.unique(
            languages[sort_order].astype(np.int64), return_index=True
        )
        rows_by_language = np.split(sort_order, starts)[1:]
        self._models = [
            SortedHashTable.of(hashes[rows], values[rows]) for rows in rows_by_language
        ]

    def __call__(self, batch: pa.RecordBatch) -> pa.ListArray:
        texts = batch["text"]
        num_models = len(self._models)
        # A text long enough to overflow a 64-bit sum is always alone in its batch.
        weight_sums = np.zeros(
            (len(texts), num_models), object if len(texts) == 1 else np.int64
        )
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, offsets in iter_ngram_chunks(texts):
            ngrams, ngram_indices = distinct(ngrams)
            hashes, hash_indices = np.unique(mix64(_keys(ngrams)), return_inverse=True)
            for model_index, model in enumerate(self._models):
                ngram_weights = model.get(hashes, 0)[hash_indices].sum(axis=0)
                weight_sums[:, model_index] += sum_segments(
                    ngram_weights.take(ngram_indices), offsets
                )
            lengths += np.diff(offsets)
        entropies = (
            UNSEEN_ENTROPY
            - weight_sums.astype(float) / _UNITS_PER_NAT / lengths.clip(1)[:, None]
        )
        lengths *= pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        columns = {
            "entropy": entropies.ravel(),
            "language": np.tile(self._languages, len(texts)),
            "characters": np.repeat(lengths, num_models),
        }
        result_offsets = np.arange(len(texts) + 1) * num_models
        return list_array(pa.record_batch(columns).to_struct_array(), result_offsets)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count the n-grams in ``text`` by language, as partial counts (language, gram, n) per slice."""
    ship_library(texts.sparkSession)
    return texts.select("language", "text").mapInArrow(
        _count_batch_ngrams, "language int, gram long, n long"
    )


def estimate_weights(ngram_counts: DataFrame) -> DataFrame:
    """Estimate model weights from the count ``n`` of each ``gram`` in each ``language``.

    The highest order uses raw counts; lower orders use continuation counts (distinct preceding
    characters). Each order has one discount, derived from the number of n-grams seen once and
    twice. The number of rows per group or join key is bounded by the alphabet size.
    """
    order_counts = materialize(ngram_counts.select("language", "gram", "n"))
    counts = order_counts.withColumn("order", lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        order_counts = order_counts.groupBy(
            "language", _ngram_suffix(order).alias("gram")
        ).agg(count("*").alias("n"))
        counts = counts.union(order_counts.withColumn("order", lit(order)))
    context_window = Window.partitionBy("language", "order", "context")
    counts = materialize(
        counts.withColumn(
            "context", shiftrightunsigned("gram", _CODE_BITS)
        ).withColumns(
            {
                "total": F.sum("n").over(context_window),
                "kinds": count("*").over(context_window),
            }
        )
    )
    n1, n2 = (count_if(col("n") == n) + 1 for n in (1, 2))
    discounts = counts.groupBy("language", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("cut")
    )
    discounted = join_lookup(
        counts, materialize(discounts), ["language", "order"]
    ).withColumns(
        {"share": expr("(n - cut) / total"), "leftover": expr("cut * kinds / total")}
    )

    def build_weight_table(
        df: DataFrame, key: Column, log_weight_sql: str
    ) -> DataFrame:
        weight = rint(expr(log_weight_sql) * _UNITS_PER_NAT).cast("long")
        return df.select(key.alias("key"), "language", weight.alias("weight"))

    tables, lower_order = [], None
    for order in range(1, ORDER + 1):
        ngrams = discounted.filter(col("order") == order)
        contexts = ngrams.select("language", "context", "leftover").distinct()
        if lower_order is None:
            ngrams = ngrams.withColumn("below", lit(2.0**-_CODE_BITS))
        else:
            ngrams = ngrams.withColumn("end", _ngram_suffix(order - 1)).join(
                lower_order, ["language", "end"]
            )
        tables += [
            build_weight_table(
                contexts, col("context") + _context_tag(order), "ln(leftover)"
            ),
            build_weight_table(
                ngrams,
                col("gram") + _ngram_tag(order),
                "log1p(share / (leftover * below))",
            ),
        ]
        lower_order = ngrams.selectExpr(
            "language", "gram AS end", "share + leftover * below AS below"
        )
    return materialize(reduce(DataFrame.union, tables))


def iter_ngram_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each character, along with each text's offset.

    Texts are left-padded with separators. Long texts are split into chunks, each of which carries
    over the previous chunk's last n-gram as context.
    """
    carryover = np.zeros(ORDER, np.uint16)
    for chunk in iter_text_chunks(texts):
        codes, offsets = encode_letters(chunk)
        follows_letter = np.concatenate([[False], codes != 0])
        follows_letter[offsets] = False
        follows_letter[0] = carryover[-1] != 0
        drop_indices = np.flatnonzero((codes == 0) & ~follows_letter[:-1])
        codes = np.delete(codes, drop_indices)
        offsets = offsets - np.searchsorted(drop_indices, offsets)

        padded = np.concatenate([carryover, codes]).astype(">u2")
        ngrams = np.ndarray(len(codes), ">u8", padded, offset=2, strides=2).astype(
            np.uint64
        )
        for prefix_length in range(1, ORDER):
            prefix_ends = (
                offsets[1:-1][np.diff(offsets[1:]) >= prefix_length] + prefix_length - 1
            )
            ngrams[prefix_ends] &= 2 ** (_CODE_BITS * prefix_length) - 1
        carryover = padded[-ORDER:].copy()
        yield ngrams, offsets


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in text_slices(texts):
                for ngrams, _ in iter_ngram_chunks(texts[row_slice]):
                    unique_ngrams, counts = pc.value_counts(
                        ngrams.view(np.int64)
                    ).flatten()
                    columns = [
                        pa.repeat(language, len(unique_ngrams)),
                        unique_ngrams,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "gram", "n"])


def _ngram_suffix(order: int) -> Column:
    return col("gram").bitwiseAND(2 ** (_CODE_BITS * order) - 1)


def _ngram_tag(order: int) -> int:
    """Return the tag for a key's leading code: a non-letter value, or 0 for full-length n-grams."""
    return order % ORDER << _CODE_BITS * (ORDER - 1)


def _context_tag(order: int) -> int:
    return ORDER + order << _CODE_BITS * (ORDER - 1)


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Return one column of keys per n-gram: its suffix at each order and that suffix's context."""
    keys = []
    for order in range(1, ORDER + 1):
        suffix = ngrams & (2 ** (_CODE_BITS * order) - 1)
        keys += [
            suffix + _ngram_tag(order),
            (suffix >> _CODE_BITS) + _context_tag(order),
        ]
    return np.array(keys)


def _iter_lookup_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    # Request the empty context, which every language has, so all appear even for texts with no letters.
    yield np.array([_context_tag(1)])
    yield from (
        _keys(distinct(ngrams)[0]).ravel()
        for ngrams, _ in iter_ngram_chunks(batch["text"])
    )
