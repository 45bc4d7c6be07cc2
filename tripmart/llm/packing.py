"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: total tokens, segments, and tokens that contribute to the loss.
Sequences are filled using the dot-product heuristic (Panigrahy et al., 2011): among the pieces that
still fit, pick the one whose demand has the largest dot product with the remaining capacity.

Examples are hash-partitioned into bounded pools, which mixes their sources, and each pool is
tokenized and packed by a single task. Only a pool's last sequences are significantly underfilled.

Duplicate rows, such as those from a mix's second pass over a source, are all packed. Copies are
numbered and assigned to pools individually. Copies that still land in the same pool are treated as
conflicting items, so no sequence contains the same example twice.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tripmart.llm.arrays import binary_array, lengths_to_offsets
from tripmart.llm.text import null_to_empty
from tripmart.llm.tokenizing import ID_TYPE, Vocabulary
from tripmart.llm.workers import assign_shards
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize

POOL_BYTES = 8 * 2**20
POOL_ROWS = 4096
TURNS_PER_PART = 1024

_SEQUENCES_PER_POOL = 2**32
_PIECES_SCHEMA = (
    "copy long, start long, length long, loss_tokens long, doc_tokens long,"
    " sequence_id long, offset long, ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int
    segments: int
    loss_tokens: int

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit is at least 1")


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    prompt: str | None = None,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Pack examples so that every token appears in exactly one piece of one sequence.

    An example consists of the tokens of the optional ``prompt`` column, which are masked from the
    loss, followed by those of ``text`` and the end token. An empty text is therefore one token. An
    example is split only if it exceeds a limit on its own. The output is deterministic.

    Returns one row per piece: ``doc_id``, the zero-based ``copy`` index of its input row, its
    ``start`` in the example, ``length``, ``loss_tokens``, ``doc_tokens``, ``sequence_id``, its
    ``offset`` in the sequence, its ``ids``, and a ``loss_mask`` of one byte per token. No sequence
    contains two pieces of the same row or its copies. Sequence ids are unique but not consecutive.
    """
    prompt_spans = (
        [_text_span(prompt, bears_loss=False, is_ended=False)] if prompt else []
    )
    spans = array(*prompt_spans, _text_span("text", bears_loss=True, is_ended=True))
    keyed_examples = examples.select(
        col("doc_id").cast("long"), spans.alias("stretches")
    )
    return _pack(keyed_examples, vocabulary, limits, pool_rows)


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    target_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Pack conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A turn is tokenized as its role and a colon, followed by its text and the end token. The last
    two contribute to the loss when the role is ``target_role``. A null role or text is treated as
    empty. Turns are deduplicated and ordered by turn number (nulls first), then role and text.

    Each conversation is one example, so it stays in a single sequence when possible. To bound task
    memory, each ``part`` of ``part_turns`` turn numbers is a separate example. A part with more
    than twice that many distinct rows is further split into hash buckets, numbered by ``strand``.

    Returns ``conv_id``, ``part`` and ``strand``, followed by the piece columns of ``pack_examples``.
    """
    turn = struct(
        col("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    part = expr(f"nvl(turn, 0) DIV {part_turns} AS part")
    keyed_turns = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id"), part).alias("example"),
        turn.alias("turn"),
    )
    num_buckets = ceil(count_distinct(xxhash64("turn")) / (2 * part_turns)).alias(
        "strands"
    )
    oversized_parts = materialize(
        keyed_turns.groupBy("example").agg(num_buckets).filter("strands > 1")
    )
    bucket = pmod(xxhash64("turn"), coalesce("strands", lit(1))).alias("strand")

    def build_turn_spans(turn: Column) -> Column:
        return array(
            _text_span(
                concat(turn["role"], lit(":")), bears_loss=False, is_ended=False
            ),
            _text_span(
                turn["text"], bears_loss=turn["role"] == target_role, is_ended=True
            ),
        )

    spans = flatten(transform(sort_array(collect_set("turn")), build_turn_spans))
    examples = (
        join_lookup(keyed_turns, oversized_parts, ["example"], counts="strands")
        .groupBy("example.conv_id", "example.part", bucket)
        .agg(spans.alias("stretches"))
    )
    return _pack(materialize(examples), vocabulary, limits, pool_rows)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Concatenate each sequence's pieces into ``ids`` and ``loss_mask``, padded to ``length``.

    ``segments`` lists the pieces with their remaining columns, from which a trainer can build its
    attention mask.
    """
    metadata_columns = [
        c
        for c in pieces.columns
        if c not in ("sequence_id", "offset", "ids", "loss_mask")
    ]
    piece = struct(
        struct("offset", *metadata_columns).alias("segment"), "ids", "loss_mask"
    )

    def concat_and_pad(name: str, padding: bytes) -> Column:
        concatenated = aggregate(
            f"pieces.{name}", lit(b""), lambda acc, x: concat(acc, x)
        )
        return rpad(concatenated, length * len(padding), lit(padding)).alias(name)

    return (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("ids", np.array(pad_id, ID_TYPE).tobytes()),
            concat_and_pad("loss_mask", bytes(1)),
            col("pieces.segment").alias("segments"),
        )
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray, conflict_keys: np.ndarray | None = None
) -> list[list[int]]:
    """Pack items, the rows of ``demands``, into bins, filling one bin at a time.

    Dimensions are normalized by capacity and weighted by total demand, so the scarcest counts most.
    The dot product favours large items. When bins hold only a few items, that would leave the small
    ones in bins of their own, so each bin reserves capacity for a target item count. Items with
    equal ``conflict_keys`` never share a bin. Ties go to the smaller item, then the earlier one.
    """
    if (demands > capacity).any():
        raise ValueError("An item is larger than a bin")
    conflict_keys = np.arange(len(demands)) if conflict_keys is None else conflict_keys
    weights = demands.sum(axis=0) / capacity.astype(float) ** 3
    pending = np.argsort((demands * weights * capacity).sum(axis=1), kind="stable")
    demands_by_dimension = np.ascontiguousarray(demands.T, float)
    bins = []
    while len(pending):
        pending_demands = demands_by_dimension.take(pending, axis=1)
        target_count = int(
            len(pending) / max((pending_demands.sum(axis=1) / capacity).max(), 1)
        )
        is_tight = (2 * target_count * pending_demands.min(axis=1) > capacity).any()
        selected = _fill_bin(
            pending_demands,
            conflict_keys[pending],
            capacity,
            weights,
            target_count if is_tight else 0,
        )
        bins.append(pending[selected].tolist())
        pending = np.delete(pending, selected)
    return bins


def _fill_bin(
    demands: np.ndarray,
    conflict_keys: np.ndarray,
    free_capacity: np.ndarray,
    weights: np.ndarray,
    target_count: int,
) -> list[int]:
    """Select the items for one bin from the columns of ``demands``, which are sorted smallest first."""
    candidates = np.arange(demands.shape[1])
    selected = []
    while len(candidates):
        scores = (demands * (weights * free_capacity)[:, None]).sum(axis=0)
        if (num_reserved := target_count - len(selected) - 1) > 0:
            unreserved = free_capacity - demands[:, :num_reserved].sum(axis=1)
            if (fits_unreserved := (demands <= unreserved[:, None]).all(axis=0)).any():
                scores[~fits_unreserved] = -1
        best = np.argmax(scores)
        selected.append(candidates[best])
        free_capacity = free_capacity - demands[:, best]
        still_fits = (demands <= free_capacity[:, None]).all(axis=0) & (
            conflict_keys != conflict_keys[best]
        )
        candidates = candidates[still_fits]
        conflict_keys = conflict_keys[still_fits]
        demands = demands.compress(still_fits, axis=1)
    return selected


def _text_span(text: Column | str, bears_loss: Column | bool, is_ended: bool) -> Column:
    """Build a span of an example, which is tokenized independently."""
    return struct(
        make_valid_utf8(null_to_empty(text)).alias("text"),
        lit(bears_loss).alias("bears_loss"),
        lit(is_ended).alias("is_ended"),
    )


def _pack(
    examples: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits, pool_rows: int
) -> DataFrame:
    """Pack the spans in the ``stretches`` column. All other columns are example keys of type long."""
    key_columns = examples.drop("stretches").columns
    size_bytes = expr(
        "aggregate(stretches.text, 0L, (bytes, text) -> bytes + octet_length(text))"
    )
    pools, _ = assign_shards(
        examples, POOL_BYTES, pool_rows, size_bytes, part_copies=True
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, [*key_columns, "copy"], vocabulary, limits)

    schema = ", ".join([*(f"{name} long" for name in key_columns), _PIECES_SCHEMA])
    by_pool = pools.withColumn("kind", xxhash64(*examples.columns)).groupBy("lot")
    return by_pool.applyInArrow(pack_pool, schema)


def _tokenize_examples(
    examples: pa.ListArray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all examples, the loss mask and each example's offset."""
    texts, *flags = examples.flatten().flatten()
    bears_loss, is_ended = (flag.to_numpy(zero_copy_only=False) for flag in flags)
    ids, offsets = vocabulary.encode(texts, ended=False)
    span_lengths = np.diff(offsets) + is_ended
    return (
        np.insert(ids, offsets[1:][is_ended], vocabulary.end_id),
        np.repeat(bears_loss, span_lengths),
        lengths_to_offsets(span_lengths)[
            lengths_to_offsets(examples.value_lengths().to_numpy())
        ],
    )


def _find_split_offsets(
    loss_cumsum: np.ndarray, example_offsets: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return the offsets that split the examples into the fewest pieces within ``limits``.

    ``loss_cumsum`` holds the number of loss tokens before each position.
    """
    split_offsets = [0]
    for end in example_offsets[1:].tolist():
        while (start := split_offsets[-1]) < end:
            window = loss_cumsum[start : min(end, start + limits.tokens) + 1]
            split_offsets.append(
                start
                + int(window.searchsorted(window[0] + limits.loss_tokens, "right"))
                - 1
            )
    return np.array(split_offsets)


def _pack_pool(
    pool: pa.Table,
    key_columns: list[str],
    vocabulary: Vocabulary,
    limits: SequenceLimits,
) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in (*key_columns, "kind")])
    ids, loss_mask, example_offsets = _tokenize_examples(
        pool["stretches"].combine_chunks(), vocabulary
    )
    loss_cumsum = lengths_to_offsets(loss_mask)
    split_offsets = _find_split_offsets(loss_cumsum, example_offsets, limits)
    row_indices = np.searchsorted(example_offsets, split_offsets[:-1], "right") - 1
    lengths = np.diff(split_offsets)
    loss_tokens = np.diff(loss_cumsum[split_offsets])
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])

    sequence_ids = np.empty_like(lengths)
    piece_offsets = np.empty_like(lengths)
    conflict_keys = pool["kind"].to_numpy()[row_indices]
    sequences = pack_bins_by_dot_product(
        demands, np.array(astuple(limits)), conflict_keys
    )
    for sequence_id, pieces in enumerate(
        sequences, pool["lot"][0].as_py() * _SEQUENCES_PER_POOL
    ):
        sequence_ids[pieces], piece_offsets[pieces] = (
            sequence_id,
            lengths_to_offsets(lengths[pieces])[:-1],
        )
    return pa.table(
        {
            **{name: pool[name].take(row_indices) for name in key_columns},
            "start": split_offsets[:-1] - example_offsets[row_indices],
            "length": lengths,
            "loss_tokens": loss_tokens,
            "doc_tokens": np.diff(example_offsets)[row_indices],
            "sequence_id": sequence_ids,
            "offset": piece_offsets,
            "ids": binary_array(ids, split_offsets),
            "loss_mask": binary_array(loss_mask.view(np.uint8), split_offsets),
        }
    )
