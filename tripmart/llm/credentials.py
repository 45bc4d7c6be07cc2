"""Detect secrets in text and link the parts of multi-part credentials.

Matches from strong detectors are always reported. Weak matches, such as a short password, username
or host, are too noisy on their own. They are reported only when an interval join finds a supporting
match in the same scope: the same paragraph and at most ``reach`` characters away. Only Spark
built-in functions are used, and only positions are shuffled, never text or secrets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripmart.llm.text import let, null_to_empty
from tripmart.runtime import materialize

MAX_SPAN_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A rule that finds the leftmost, non-overlapping, non-empty matches of a Java ``pattern``.

    A match is dropped unless it starts with a match of the ``accept`` regex. If ``hints`` is set,
    only texts containing at least one of those substrings are scanned. A detector is weak if
    ``needs`` is set: its matches require a nearby match of one of the listed kinds.
    """

    kind: str
    pattern: str
    accept: str = ""
    hints: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()


# Regex fragments for assignments such as `api_key = "..."`.
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_ACCOUNT_NAME = r"(?i:user(?:_?name)?|login|account|(?:client|key|app)_?id)"
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
# A scheme can start after any plus sign. Cap its length to avoid rescanning form-encoded text
# once per word.
_SCHEME = r"[a-z][a-z0-9+]{0,31}+"
_IPV4_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"

DETECTORS = (
    Detector(
        "assign",
        f"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}+",
        accept=f"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}{{12}}",
        hints=(":", "="),
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", hints=("AKIA",)),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "short",
        f"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}+",
        accept=f"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}{{4,11}}$",
        hints=(":", "="),
        needs=("access", "account", "endpoint"),
    ),
    Detector(
        "bare",
        r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_-]{32,}={0,2}",
        accept=r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        needs=("access", "account", "endpoint"),
    ),
    Detector(
        "account",
        rf"{_ACCOUNT_NAME}{_ASSIGNMENT_OPERATOR}[\w.@+-]+|(?<![\w.+-])[\w.+-]++@[\w-]+\.[\w.-]*\w",
        hints=(":", "=", "@"),
        needs=("assign", "short", "bare"),
    ),
    Detector(
        "endpoint",
        rf"(?<![\w.])(?:{_SCHEME}://[\w.-]*\w|{_IPV4_ADDRESS}(?!\w))(?::\d{{1,5}})?",
        needs=("assign", "access", "short", "bare"),
    ),
)

_PARAGRAPH_BREAK = Detector("paragraph break", r"\n[\x20\t\r]*+\n", hints=("\n",))


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_SPAN_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id`` and detected ``spans`` (an empty array if there are none).

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``linked``
    flag that is true for weak matches. Spans are sorted by start, then by detector order. A weak
    match and its supporting match must not overlap and must be at most ``reach`` characters apart.
    """
    if reach < 1:
        raise ValueError("The reach is at least one character")
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            _scan(null_to_empty("text"), detectors).alias("matches"),
        )
    )
    matches = _locate_matches(scanned)
    strong_matches = matches.filter(
        col("kind").isin([d.kind for d in detectors if not d.needs])
    )
    findings = strong_matches.withColumn("linked", lit(False)).unionByName(
        _confirm_weak_matches(matches, detectors, reach).withColumn("linked", lit(True))
    )
    span = struct("kind", "start", "end", "linked").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "rank", span)))
    spans = findings.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _scan(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all detector matches plus paragraph breaks, or null if no detector matches."""
    all_matches = concat(
        *(_extract_matches(text, d, rank) for rank, d in enumerate(detectors))
    )
    breaks = _extract_matches(text, _PARAGRAPH_BREAK, len(detectors))
    return let(
        all_matches, lambda matches: when(size(matches) > 0, concat(matches, breaks))
    )


def _extract_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Extract a detector's matches as an array of structs.

    Spark does not return match positions, so each struct records the length of the preceding gap.
    """

    def build_structs(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                lit(detector.kind).alias("kind"),
                lit(rank).alias("rank"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                length(match).alias("length"),
                match.rlike(f"^(?:{detector.accept})").alias("accepted"),
            ),
        )

    def annotate_matches(matches: Column) -> Column:
        with_gaps = let(
            split(text, detector.pattern), lambda gaps: build_structs(matches, gaps)
        )
        return when(size(matches) > 0, with_gaps)

    has_hint = reduce(or_, map(text.contains, detector.hints or ("",)))
    raw_matches = regexp_extract_all(text, lit(detector.pattern), 0)
    return coalesce(when(has_hint, let(raw_matches, annotate_matches)), array())


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per accepted match, with its offsets and paragraph index."""
    cumulative_window = Window.partitionBy("row", "rank").orderBy("number")
    is_break = col("kind") == _PARAGRAPH_BREAK.kind
    return (
        scanned.select("row", inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope", count_if(is_break).over(Window.partitionBy("row").orderBy("start"))
        )
        .filter(col("accepted") & ~is_break)
        .select("row", "scope", "kind", "rank", "start", "end")
    )


def _confirm_weak_matches(
    matches: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return weak matches with a supporting match of a required kind within ``reach`` characters.

    Uses a binned range join with bin width ``reach``. Each match is replicated to its endpoints'
    bins and the adjacent ones, while weak matches probe only their endpoints' bins. Only nearby
    matches are compared, regardless of document length.
    """
    bins = [floor(col(col_name) / reach) for col_name in ("start", "end")]
    nearby_bins = array_distinct(
        array(*(b + offset for b in bins for offset in (-1, 0, 1)))
    )
    other = struct("kind", "start", "end").alias("other")
    candidates = matches.select(
        "row", "scope", explode(nearby_bins).alias("band"), other
    )
    weak_matches = matches.filter(
        col("kind").isin([d.kind for d in detectors if d.needs])
    )
    probes = weak_matches.withColumn("band", explode(array_distinct(array(*bins))))

    kind_conds = (
        (col("kind") == d.kind) & col("other.kind").isin(*d.needs) for d in detectors
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    same_bin = expr(
        " AND ".join(f"a.{key} = o.{key}" for key in ("row", "scope", "band"))
    )
    join_cond = same_bin & reduce(or_, kind_conds) & gap.between(0, reach)
    confirmed = probes.alias("a").join(
        candidates.alias("o").hint("merge"), join_cond, "left_semi"
    )
    return confirmed.drop("band").distinct()
