"""Read and write CSV deliveries of processed trips, with a header and 24 positional fields."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import labels
from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize
from tripmart.schemas import (
    NUMERIC_COLUMNS,
    PROCESSED_FIELDS,
    PROCESSED_LINES,
    PROCESSED_TEXT,
    to_ddl,
)

# Quotes may only enclose whole fields. Inside a quoted field, a quote is escaped by doubling it.
_WELL_FORMED_PATTERN = r'\A[^"]*+(?:(?<![^,])(?:"[^"]*+")++(?![^,])[^"]*+)*+\z'
# By default, Spark's CSV parser treats backslashes and NUL as special characters.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {"header": True, "lineSep": "\n", **_QUOTE_OPTIONS}
_FILES_CONF_PREFIX = "spark.sql.files"
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
TRIPS_PER_FILE = 500_000


def write_delivery(
    trips_df: DataFrame,
    output_dir: str,
    prefix: str = "trips",
    trips_per_file: int = TRIPS_PER_FILE,
) -> str:
    """Write prepared trips as CSV to a directory with a random suffix and return its path.

    Existing deliveries are never overwritten. Null and NaN are written as empty fields. Missing
    columns are also written as empty fields to preserve column positions.
    """
    input_columns = set(trips_df.columns)

    def build_field_expr(column: str) -> str:
        if column not in input_columns:
            return f"STRING(NULL) AS {column}"
        return (
            f"nanvl({column}, NULL) AS {column}"
            if column in NUMERIC_COLUMNS
            else column
        )

    path = f"{output_dir.rstrip('/')}/{prefix}_{secrets.token_hex(4)}"
    trips_df.selectExpr(*map(build_field_expr, PROCESSED_FIELDS)).write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=trips_per_file,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path, mode="errorifexists")
    return path


def read_delivery(spark: SparkSession, *paths: str) -> DataFrame:
    """Read deliveries written by ``write_delivery``. Quoted fields may span multiple lines."""
    reader = spark.read.schema(to_ddl(PROCESSED_TEXT)).options(
        **_CSV_OPTIONS, multiLine=True
    )
    return reader.csv(list(paths))


def read_foreign_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read third-party CSV files line by line and parse them with ``parse_lines``.

    The first line of each file is always skipped. Every remaining line produces a row, even if it
    is empty. An unclosed quote only affects its own line, and large files are split across tasks.
    """
    # Spark does not expose line numbers. Setting openCostInBytes to maxPartitionBytes gives each
    # file split its own task, so a file's header is the first row of its task.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        f"{_FILES_CONF_PREFIX}.openCostInBytes",
        cloned_session.conf.get(f"{_FILES_CONF_PREFIX}.maxPartitionBytes"),
    )
    cloned_session.conf.unset(f"{_FILES_CONF_PREFIX}.maxPartitionNum")
    is_first_in_partition = "line_id = shiftleft(BIGINT(spark_partition_id()), 33)"
    lines_df = _split_lines(cloned_session, paths).filter(
        f"NOT (split_start = 0 AND {is_first_in_partition})"
    )
    lines_jdf = lines_df.select("line_text")._jdf
    rdd_backed_jdf = spark._jsparkSession.createDataFrame(
        lines_jdf.rdd(), lines_jdf.schema()
    )
    return parse_lines(DataFrame(rdd_backed_jdf, spark))


def number_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files into the ``PROCESSED_LINES`` schema, numbering lines from 1 in each file.

    A line's number is its position within its split plus the line counts of the preceding splits,
    which avoids processing a whole file in a single task.
    """
    lines_df = materialize(_split_lines(spark, paths))
    split_keys = ["file_name", "split_start"]
    split_stats_df = aggregate(
        lines_df.groupBy(*split_keys), last_id="max(line_id)", size="count(*)"
    )
    last_line_no_expr = "sum(size) OVER (PARTITION BY file_name ORDER BY split_start)"
    joined_df = join_lookup(
        lines_df,
        materialize(with_sql_columns(split_stats_df, last_no=last_line_no_expr)),
        split_keys,
        counts="size",
    )
    return with_sql_columns(joined_df, line_no="last_no - (last_id - line_id)").select(
        *PROCESSED_LINES
    )


def _split_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(dict.fromkeys(paths)), lineSep="\n").selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def read_landed_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw CSV lines landed as Parquet, one row per line."""
    return spark.read.schema(to_ddl(PROCESSED_LINES)).parquet(*paths)


def read_line_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Parse CSV lines landed as Parquet, skipping each file's header line."""
    return parse_lines(
        read_landed_lines(spark, *paths).filter("line_no <> 1").drop("line_no")
    )


def field_count(line_expr: str) -> str:
    """Return SQL that counts the fields in a well-formed CSV line. An empty line has one field."""
    return f"""(length(regexp_replace({line_expr}, '"[^"]*+"|[^",]++', '')) + 1)"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with a ``well_formed`` flag and the 24 parsed string fields.

    Carriage returns are removed. Empty and missing fields are null, and extra fields are ignored.
    A line with a misplaced or unclosed quote is malformed, and all its fields are null.
    """
    lines_df = with_sql_columns(lines_df, line_text=labels.without_returns("line_text"))
    lines_df = with_sql_columns(
        lines_df, well_formed=f"line_text RLIKE r'{_WELL_FORMED_PATTERN}'"
    )
    quote_options_sql = ", ".join(
        literal(item) for option in _QUOTE_OPTIONS.items() for item in option
    )
    parse_expr = f"IF(well_formed, from_csv(line_text, '{to_ddl(PROCESSED_TEXT)}', map({quote_options_sql})), NULL)"
    # Use the inline generator so each line is parsed once rather than by every downstream filter.
    return lines_df.selectExpr("* EXCEPT (line_text)", f"inline(array({parse_expr}))")
