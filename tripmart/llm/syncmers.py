"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer, a sequence of ``k`` units, is an anchor if its smallest s-mer is its first or last. This
depends only on the k-mer, so a passage has the same anchors wherever it appears, and every passage
of ``2k - s - 1`` units has at least one. Two texts share a passage when a chain of anchors has the
same relative positions in both. Everything uses built-in row-level functions, so neither computing
nor comparing fingerprints requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tripmart.llm.text import let, null_to_empty, words

# Unicode blocks for scripts written without spaces: Thai through Myanmar, Khmer, and CJK.
_UNSPACED_SCRIPT_RANGES = "\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff"
_WORD_CHAR = rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]"
MAX_WORD_LENGTH = 48

CHARACTER_PATTERN = r"(?s)."
# Match words, falling back to single characters for unspaced scripts and runs over MAX_WORD_LENGTH.
SCRIPT_AWARE_PATTERN = rf"(?<!{_WORD_CHAR}){_WORD_CHAR}{{1,{MAX_WORD_LENGTH}}}+(?!{_WORD_CHAR})|[^\x20\x09-\x0D]"
# Maximum distance in units between consecutive anchors in a chain; enough to span a replaced word.
MAX_GAP = 16

_HASH_BITS = 32
_POSITION_BITS = 31


def closed_syncmers(
    text: Column | str, k: int = 5, s: int = 2, unit: str = SCRIPT_AWARE_PATTERN
) -> Column:
    """Return a text's anchors in order, as structs of ``position`` (in units) and ``hash``.

    Units are the matches of the ``unit`` regex. S-mers are compared by hash, and a first or last
    s-mer that ties for the minimum qualifies. A text too short to contain a syncmer gets a single
    anchor for the whole text. Null texts and texts with no units have no anchors.
    """
    if not 0 < s < k:
        raise ValueError("The inner length must be positive and less than the outer")
    last_offset = k - s

    def select_anchors(smer_hashes: Column) -> Column:
        def is_closed(start: Column) -> Column:
            boundary_min = least(smer_hashes[start], smer_hashes[start + last_offset])
            return boundary_min <= array_min(
                F.slice(smer_hashes, start + 2, last_offset)
            )

        def build_anchor(start: Column) -> Column:
            covering_hashes = (
                smer_hashes[start + offset]
                for offset in (*range(0, last_offset, s), last_offset)
            )
            return _anchor(start, xxhash64(*covering_hashes))

        starts = sequence(lit(0), size(smer_hashes) - last_offset - 1)
        return transform(F.filter(starts, is_closed), build_anchor)

    def compute_fingerprint(units: Column) -> Column:
        smer_hashes = transform(
            sequence(lit(0), size(units) - s),
            lambda start: xxhash64(*(units[start + offset] for offset in range(s))),
        )
        fallback = F.slice(array(_anchor(lit(0), xxhash64(units))), 1, size(units))
        syncmers = when(size(units) >= k, let(smer_hashes, select_anchors))
        return let(
            syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    return let(words(text, unit), compute_fingerprint)


def fingerprint(
    text: Column | str, k: int = 5, s: int = 2, unit: str = SCRIPT_AWARE_PATTERN
) -> Column:
    """Serialize a text's anchors for storage and comparison, e.g. ``0:9c41e07b 3:5d2f88a1``.

    Each entry holds an anchor's position and the low 32 bits of its hash. Returns an empty string
    for a text with no anchors.
    """

    def format_anchor(anchor: Column) -> Column:
        return concat_ws(
            ":", anchor["position"], F.hex(_low_bits(anchor["hash"], _HASH_BITS))
        )

    return lower(
        array_join(transform(closed_syncmers(text, k, s, unit), format_anchor), " ")
    )


def parse_anchors(fingerprint: Column | str) -> Column:
    """Parse a fingerprint string into an array of anchors. Null yields an empty array."""

    def parse_anchor(entry: Column) -> Column:
        position, hex_hash = (substring_index(entry, ":", side) for side in (1, -1))
        return _anchor(position.cast("int"), conv(hex_hash, 16, 10).cast("long"))

    return transform(
        array_remove(split(null_to_empty(fingerprint), " "), ""), parse_anchor
    )


def chain_anchors(
    left: Column | str, right: Column | str, max_gap: int = MAX_GAP
) -> Column:
    """Return the passages shared by two anchor arrays as chains, ordered by shift and position.

    The nth occurrence of a hash on the left matches its nth occurrence on the right. A chain is a
    run of matches at most ``max_gap`` units apart with the same ``shift`` (right position minus
    left). Each chain holds its ``anchors`` count and its ``first`` and ``last`` left positions.
    An isolated match is dropped as coincidental unless it has the same position in both texts.
    """

    def build_chains(matches: Column) -> Column:
        def summarize_chain(start: Column, end: Column) -> Column:
            return struct(
                shiftright(matches[start], _HASH_BITS).cast("int").alias("shift"),
                (end - start).alias("anchors"),
                _low_bits(matches[start], _POSITION_BITS).cast("int").alias("first"),
                _low_bits(matches[end - 1], _POSITION_BITS).cast("int").alias("last"),
            )

        def split_at_bounds(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, size(bounds))
            return transform(
                ends, lambda end, index: summarize_chain(bounds[index], end)
            )

        return let(
            _run_bounds(matches, lambda previous, match: match - previous > max_gap),
            split_at_bounds,
        )

    chains = let(_match_anchors(left, right), build_chains)
    return F.filter(
        chains, lambda chain: (chain["anchors"] > 1) | (chain["shift"] == 0)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprint strings, where only chained anchors match.

    Identical texts score 1, even if empty. Texts that share half their content score 1/3.
    """
    return anchor_similarity(parse_anchors(left), parse_anchors(right))


def anchor_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute ``fingerprint_similarity`` on parsed anchor arrays, for one-to-many comparisons."""

    def compute_jaccard(pair: Column) -> Column:
        chains = chain_anchors(pair[0], pair[1])
        num_shared = aggregate(
            chains, lit(0), lambda acc, chain: acc + chain["anchors"]
        )
        # Most pairs share no anchors, and checking for overlap is much cheaper than chaining.
        num_shared = when(
            arrays_overlap(pair[0]["hash"], pair[1]["hash"]), num_shared
        ).otherwise(0)
        total_anchors = size(pair[0]) + size(pair[1])
        return let(
            num_shared, lambda n: coalesce(try_divide(n, total_anchors - n), lit(1.0))
        )

    return let(array(left, right), compute_jaccard)


def align_fingerprints(
    pairs: DataFrame, keys: Sequence[str], left: Column | str, right: Column | str
) -> DataFrame:
    """Explode ``chain_anchors`` into one row per chain, with ``keys`` in a leading ``pair`` struct."""
    return pairs.select(struct(*keys).alias("pair"), inline(chain_anchors(left, right)))


def _match_anchors(left: Column | str, right: Column | str) -> Column:
    """Return sorted matches, each packed as its shift (high bits) and left position (low bits).

    Both sides are sorted together by hash, side and position. Each run of left anchors is then
    followed by the right anchors with the same hash, so each anchor is compared with at most one
    other.
    """

    def build_sort_keys(anchors: Column | str, side: int) -> Column:
        def pack_key(anchor: Column) -> Column:
            side_and_position = anchor["position"].cast("long") + (
                side << _POSITION_BITS
            )
            return shiftleft(anchor["hash"], _HASH_BITS) + side_and_position

        return transform(anchors, pack_key)

    def xor_prefixes(key: Column, other_key: Column) -> Column:
        return shiftrightunsigned(key.bitwiseXOR(other_key), _POSITION_BITS)

    def collect_matches(merged: Column, bounds: Column) -> Column:
        def pack_match(left_key: Column, right_key: Column) -> Column:
            left_pos = _low_bits(left_key, _POSITION_BITS)
            right_pos = _low_bits(right_key, _POSITION_BITS)
            return shiftleft(right_pos - left_pos, _HASH_BITS) + left_pos

        def match_adjacent_runs(boundary: Column, index: Column) -> Column:
            start, end = bounds[index - 1], bounds[index + 1]
            offsets = sequence(lit(0), least(boundary - start, end - boundary) - 1)
            matches = transform(
                offsets, lambda n: pack_match(merged[start + n], merged[boundary + n])
            )
            return when(
                xor_prefixes(get(merged, boundary - 1), get(merged, boundary)) == 1,
                matches,
            )

        return sort_array(flatten(_drop_nulls(transform(bounds, match_adjacent_runs))))

    def match_sorted_keys(merged: Column) -> Column:
        bounds = _run_bounds(
            merged, lambda previous, key: xor_prefixes(previous, key) != 0
        )
        return let(bounds, lambda run_bounds: collect_matches(merged, run_bounds))

    return let(
        sort_array(concat(build_sort_keys(left, 0), build_sort_keys(right, 1))),
        match_sorted_keys,
    )


def _run_bounds(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Return the start index of each run in an array, followed by the array's size."""

    def mark_run_start(value: Column, index: Column) -> Column:
        return when((index == 0) | is_boundary(get(values, index - 1), value), index)

    return concat(_drop_nulls(transform(values, mark_run_start)), array(size(values)))


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())


def _low_bits(value: Column, num_bits: int) -> Column:
    return value.bitwiseAND(2**num_bits - 1)


def _anchor(position: Column, hash_value: Column) -> Column:
    return struct(position.alias("position"), hash_value.alias("hash"))
