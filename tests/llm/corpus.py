"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, included to detect name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc key row block flags text_sha256 identity leads lot size draw copies threshold score"
    " verdict place toxic prompt _copy a.b"
).split()

_SYLLABLES = "ka lo mi ne ru sa ti vo be du".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCS: list[Doc] = [
    (-(2**63), None),
    (2**63 - 1, ""),
    (9001, " \t\r\n\x0b\x0c"),
    (None, "no id"),
    (None, "NO ID"),
    (9002, "a row that comes twice"),
    (9002, "a row that comes twice"),
    (9002, "the same id with another text"),
    (9003, "Éa 𝒁\u00a0ß\x00\x1c İ e\u0301 漢字 🙂"),
    (9004, "x" * 70_000),
    (9005, generate_text(-1, 30_000)),
]

# Texts that commonly expose tokenizer bugs.
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces   and more    ",
    "the sign ▁ for a space▁▁",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "it's 12345.6\n\n\tthey'll\r\n \n x",
    "\u00a0 a \u2003 b\u3000 c\x85 d",
    "漢字かな交じり文、𠮷野家。🙂👩‍👩‍👧 \U000e0001\U000e0002\ufffd\x00",
    "ab" * 500,
    "-" * 1001 + " " * 333,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and any extra string columns.

    Also adds literal columns whose names conflict with the operators' internal columns.
    """
    columns = ("doc_id", "text", *extra_columns)
    schema = pa.schema(
        {name: pa.int64() if name == "doc_id" else pa.string() for name in columns}
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    conflicting_columns = (
        lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    )
    return spark.createDataFrame(table).repartition(3).select("*", *conflicting_columns)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
