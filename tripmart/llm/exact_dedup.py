"""Exact deduplication in two passes, of which the second shuffles only likely copies.

The first pass counts the texts' hashes into a Bloom filter and keeps the cells that were hit twice.
The second probes that filter: a row that misses it is unique and passes straight through, and the
others are grouped by their SHA-256. Everything is a built-in function.

Texts are equal if they are identical once A to Z are lower-cased; null equals empty. Of equal
texts, the row with the largest ``doc_id`` stays. A null id is the smallest, and of several rows
with the largest id exactly one stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    struct,
    when,
    xxhash64,
)

from tripmart.functions.sql import aggregate
from tripmart.llm.text import ascii_lower, null_to_empty
from tripmart.runtime import materialize

FILTER_BITS = 21

# A block of the filter has a lane per hash function, and a lane is a long of 4-bit counters.
_LANES = range(4)
_COUNTERS_PER_LANE = 15
_COUNTER_MAX = 15
_COUNTER_ONES = int("1" * _COUNTERS_PER_LANE, 16)
_ROWS_PER_BLOCK = 4
_NUM_SALTS = 1024


def text_digest(text: Column | str) -> Column:
    """The SHA-256, in hex, under which equal texts meet."""
    return sha2(ascii_lower(null_to_empty(text)), 256)


def _counter_increment_sql(lane: int) -> str:
    """SQL for a 1 in the counter that a digest uses in a lane."""
    return f"shiftleft(1L, 4 * INT(pmod(xxhash64({lane}, text_sha256), {_COUNTERS_PER_LANE})))"


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A blocked Bloom filter of the digests that occur more than once; it misses none."""

    blocks: DataFrame
    bits: int

    @classmethod
    def build(
        cls, digests: DataFrame, max_bits: int = FILTER_BITS
    ) -> DuplicateBloomFilter:
        """Count the ``text_sha256`` of stored rows.

        The counters grow with the rows and stay on the executors. Only the flags of those that
        reached two are kept, folded onto at most ``2 ** max_bits`` blocks of 16 bytes, which bounds
        the broadcast. A filter too small for its repeats sends more rows into the shuffle, and
        changes no result.
        """
        counting_bits = (digests.count() // _ROWS_PER_BLOCK).bit_length()
        bits = min(counting_bits, max_bits)
        counted = aggregate(
            digests.groupBy(cls._block(counting_bits)),
            members="count(*)",
            **{f"lane{n}": f"try_sum({_counter_increment_sql(n)})" for n in _LANES},
        )
        twice = [
            f"(lane{n} >> 1 | lane{n} >> 2 | lane{n} >> 3) & {_COUNTER_ONES}"
            for n in _LANES
        ]
        # A block whose counters may have run over answers yes to everything.
        flags = when(col("members") > _COUNTER_MAX, -1).when(
            least(*map(expr, twice)) > 0, cls._interleaved(twice)
        )
        folded = (
            counted.select(
                (col("block") % 2**bits).alias("block"), flags.alias("flags")
            )
            .dropna()
            .groupBy("block")
            .agg(bit_or("flags").alias("flags"))
        )
        return cls(materialize(folded), bits)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``text_sha256`` is certainly unique, and those that may have copies."""
        wanted = self._interleaved([_counter_increment_sql(lane) for lane in _LANES])
        hit = coalesce("flags", lit(0)).bitwiseAND(wanted) == wanted
        blocks = broadcast(self.blocks)
        probed = rows.select("*", self._block(self.bits)).join(blocks, "block", "left")
        return probed.filter(~hit).select(rows.columns), probed.filter(hit).select(
            rows.columns
        )

    @staticmethod
    def _block(bits: int) -> Column:
        return xxhash64("text_sha256").bitwiseAND(2**bits - 1).alias("block")

    @staticmethod
    def _interleaved(lanes: list[str]) -> Column:
        return expr(" | ".join(f"shiftleft({sql}, {n})" for n, sql in enumerate(lanes)))


def find_exact_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    digests = _materialize_digests(docs)
    unique, suspects = DuplicateBloomFilter.build(digests, filter_bits).split(digests)

    # Each group is summed up per salt and answered per salt, so no task sees a large one whole.
    suspects = suspects.withColumn("salt", pmod(xxhash64("row"), lit(_NUM_SALTS)))
    group = Window.partitionBy("text_sha256")
    groups = suspects.groupBy("text_sha256", "salt").agg(
        F.max(F.max(struct("doc_id", "row"))).over(group).alias("winner"),
        F.sum(count("*")).over(group).alias("group_size"),
    )
    grouped = suspects.join(groups.hint("merge"), ["text_sha256", "salt"]).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row = winner.row AS kept",
        "text_sha256",
    )
    return grouped.unionByName(
        unique.selectExpr(
            "doc_id",
            "doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The rows that stay, with all their columns. Texts that miss the filter are not shuffled."""
    digests = _materialize_digests(docs)
    repeats = DuplicateBloomFilter.build(digests, filter_bits)
    _, suspect_digests = repeats.split(digests)
    unique, suspects = repeats.split(
        docs.select(
            struct("*").alias("doc"), "doc_id", text_digest("text").alias("text_sha256")
        )
    )

    # With the id in the key, the members of a large group spread over all tasks. Rows that repeat
    # their id too are cut to one in each task before the shuffle, which the join then reuses.
    key = struct("text_sha256", "doc_id").alias("key")
    winners = suspect_digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("doc_id")
    )
    staying = (
        suspects.select("doc", key)
        .withColumn(
            "place", row_number().over(Window.partitionBy("key").orderBy("doc.text"))
        )
        .filter("place = 1")
        .join(winners.select(key).hint("merge"), "key")
    )
    return unique.select("doc").union(staying.select("doc")).select("doc.*")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    row = monotonically_increasing_id().alias("row")
    return materialize(
        docs.select("doc_id", text_digest("text").alias("text_sha256"), row)
    )
