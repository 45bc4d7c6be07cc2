"""Supply Python tasks with the entries they need from a lookup table of any size.

Lexicons, language models and pair counts all grow with the corpus. A table is broadcast if its row
count is small enough. Otherwise it is never collected: the input rows are split into shards (the
``lot`` column), each input shard requests its distinct keys, and a join fetches only those entries.
A hot key needed by every document therefore costs one request per input shard. Both strategies run
the same code on the same entries, so they produce identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tripmart.llm.workers import batch_slices, assign_shards, ship_library
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize

MAX_BROADCAST_ROWS = 2_000_000

_SHARD_BYTES = 4 * 2**20
_LOT_ROWS = 100_000

BatchFunction = Callable[[pa.RecordBatch], pa.Array]


@dataclass(frozen=True)
class Lookup:
    """A row-wise computation that looks up materialized ``entries`` by a ``key`` of type long.

    ``keys_of`` yields the keys a batch of rows needs, in any number of arrays. ``prepare`` takes a
    table containing at least those entries and returns a function that maps the batch to one
    ``result_type`` value per row.

    If keys have many entries, a ``shard`` column can split the table into ``shards`` parts, which a
    task loads one at a time. Results must then be lists, and are concatenated in shard order.
    """

    entries: DataFrame
    keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
    prepare: Callable[[pa.Table], BatchFunction]
    result_type: str
    shards: int = 1
    broadcast_rows: int = MAX_BROADCAST_ROWS

    def apply(self, rows: DataFrame, inputs: Mapping[str, Column]) -> DataFrame:
        """Return each row as a ``row`` struct, with the ``result`` computed from its ``inputs``."""
        ship_library(rows.sparkSession)
        input_columns = (column.alias(name) for name, column in inputs.items())
        queries = rows.select(
            struct("*").alias("row"), struct(*input_columns).alias("inputs")
        )
        can_broadcast = self.entries.count() <= self.broadcast_rows
        results = (
            self._by_broadcast(queries) if can_broadcast else self._by_join(queries)
        )
        return results.select("row", "result")

    def _by_broadcast(self, queries: DataFrame) -> DataFrame:
        broadcast_fn = queries.sparkSession.sparkContext.broadcast(
            self.prepare(self.entries.toArrow())
        )

        def compute_results(inputs: pa.Array) -> pa.Array:
            batches = batch_slices(pa.RecordBatch.from_struct_array(inputs))
            return pa.concat_arrays(list(map(broadcast_fn.value, batches)))

        return queries.withColumn(
            "result", arrow_udf(compute_results, self.result_type)("inputs")
        )

    def _by_join(self, queries: DataFrame) -> DataFrame:
        keys_of = self.keys_of
        prepare = self.prepare
        input_names = queries.select("inputs.*").columns

        def iter_batches(input_shard: pa.Table) -> Iterator[pa.RecordBatch]:
            for batch in input_shard.select(input_names).to_batches():
                yield from batch_slices(batch)

        def build_key_requests(input_shard: pa.Table) -> pa.Table:
            keys = np.empty(0, np.int64)
            for batch in iter_batches(input_shard):
                for batch_keys in keys_of(batch):
                    keys = (
                        pa.array(np.concatenate([keys, batch_keys.view(np.int64)]))
                        .unique()
                        .to_numpy()
                    )
            return pa.table(
                {"lot": pa.repeat(input_shard["lot"][0], len(keys)), "key": keys}
            )

        def compute_results(input_shard: pa.Table, entries: pa.Table) -> pa.Table:
            shard_results = pa.chunked_array(
                list(map(prepare(entries), iter_batches(input_shard)))
            )
            return input_shard.select(["asked", "shard"]).append_column(
                "result", shard_results
            )

        digests = (
            sha2(col(f"inputs.{name}").cast("string"), 256) for name in input_names
        )
        queries = queries.withColumn(
            "asked", unhex(sha2(to_json(array(*digests)), 256))
        )
        input_shards, _ = assign_shards(
            queries.select("asked", "inputs.*"), _SHARD_BYTES, _LOT_ROWS
        )
        key_requests = input_shards.groupBy("lot").applyInArrow(
            build_key_requests, "lot long, key long"
        )
        entry_shard = col("shard").cast("int") if self.shards > 1 else lit(0)
        matched_entries = key_requests.join(
            self.entries.hint("merge"), "key"
        ).withColumn("shard", entry_shard)
        results = (
            input_shards.withColumn(
                "shard", explode(sequence(lit(0), lit(self.shards - 1)))
            )
            .groupBy("lot", "shard")
            .cogroup(matched_entries.groupBy("lot", "shard"))
            .applyInArrow(
                compute_results, f"asked binary, shard int, result {self.result_type}"
            )
            .groupBy("asked", "shard")
            .agg(first("result").alias("result"), count("*").alias("copies"))
        )
        if self.shards > 1:
            ordered_results = sort_array(collect_list(struct("shard", "result")))[
                "result"
            ]
            results = results.groupBy("asked", "copies").agg(
                flatten(ordered_results).alias("result")
            )
        return join_lookup(
            queries, materialize(results), ["asked"], "inner", counts="copies"
        )
