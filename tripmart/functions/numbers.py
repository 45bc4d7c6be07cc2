"""Exact decimal arithmetic on doubles and numeric strings, rounding once, half away from zero."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class DecimalSpec(NamedTuple):
    """A decimal precision and scale; ``str()`` returns the SQL type name."""

    precision: int
    scale: int

    def __str__(self) -> str:
        return f"DECIMAL({self.precision},{self.scale})"


MONEY = DecimalSpec(10, 2)
MILES = DecimalSpec(10, 3)
MINUTES = DecimalSpec(10, 2)
MONEY_SUM = DecimalSpec(20, 2)
PERCENT = DecimalSpec(20, 2)

_UNSCALED_TYPE = DecimalSpec(28, 0)
# No string is long enough for its digits to span an exponent gap of 10 ** 15.
_EXPONENT_TAIL_DIGITS = 15
_MIN_PLACE_SENTINEL = -(2**62)
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite_or_zero(double: str) -> str:
    """Replace a null, NaN or infinite double with 0."""
    return f"IF(abs({double}) < DOUBLE('Infinity'), {double}, 0D)"


def is_number(text: str) -> str:
    """Check whether a string is a number in decimal or scientific notation."""
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"


def number_or_zero(text: str) -> str:
    """Return the string if it is numeric, otherwise ``'0'``."""
    return f"IF({is_number(text)}, {text}, '0')"


def truncate_to_integer(double: str) -> str:
    """Truncate a double toward zero; return null if it is NaN or overflows BIGINT."""
    return f"IF({double} < {2**63}D, try_cast({double} AS BIGINT), NULL)"


def parse_integer(number_text: str) -> str:
    """Parse a numeric string as BIGINT, truncating toward zero; return null on overflow."""
    exact_path = f"try_cast({truncated_sum({'text': 1}, 0)} AS BIGINT)"
    fast_path = "BIGINT(DOUBLE(text))"
    is_safe = "abs(DOUBLE(text)) < IF(length(text) < 16, 1E15, 0.5D)"
    return f"transform(array({number_text}), text -> IF({is_safe}, {fast_path}, {exact_path}))[0]"


def is_positive_text(number_text: str) -> str:
    """Check whether a numeric string is positive, even if it would underflow a double."""
    has_positive_digit = rf"{number_text} RLIKE r'\A *+\+?+[0.]*+[1-9]'"
    return f"({number_text} <> '0.0' AND {has_positive_digit})"


def castable(number_text: str) -> str:
    """Make a numeric string safe to cast to any money or distance type.

    Extreme exponents would fail the cast, so tiny values become ``'0'`` and huge values null.
    """
    magnitude = f"abs(DOUBLE({number_text}))"
    return f"CASE WHEN {magnitude} < 1E-30 THEN '0' WHEN {magnitude} < 1E30 THEN {number_text} END"


def to_shortest_string(double: str) -> str:
    """Return a finite double's shortest round-trip string; Java 17 prints 2e23 with 17 digits."""
    candidates = f"transform(array('%.14e', '%.15e', '%.16e'), form -> format_string(form, {double}))"
    shortest = f"filter({candidates}, form -> DOUBLE(form) = {double})[0]"
    return f"IF(length(STRING({double})) < 16, STRING({double}), {shortest})"


def compress_exponent_gaps(number_texts: str) -> str:
    """Shrink the exponents in an array of numeric strings to 64 bits, preserving the truncated sum.

    Each exponent's head (all but its last ``_EXPONENT_TAIL_DIGITS`` digits) is replaced by its rank
    among all heads and their successors, compared as digit strings. Equal or consecutive heads
    remain so, and all others stay far enough apart that their terms' digits cannot overlap.
    """
    exponent = r"regexp_extract(term, r'[eE][+-]?+(\d+)')"
    head = f"trim(LEADING '0' FROM left({exponent}, length({exponent}) - {_EXPONENT_TAIL_DIGITS}))"
    trimmed_head = "trim(TRAILING '9' FROM head)"
    successor = f"""left({trimmed_head}, length({trimmed_head}) - 1) || (INT('0' || right({trimmed_head}, 1)) + 1)
        || repeat('0', length(head) - length({trimmed_head}))"""
    rank_keys = (
        f"flatten(transform(heads || array(''), head -> array(head, {successor})))"
    )
    rank = f"""size(filter(array_distinct({rank_keys}), mark ->
        IF(length(mark) = length(head), mark < head, length(mark) < length(head))))"""
    prefix = "regexp_extract(term, '[^eE]*+[eE][+-]?', 0)"
    compressed_term = f"IF(head = '', term, {prefix} || {rank} || right({exponent}, {_EXPONENT_TAIL_DIGITS}))"
    heads = f"array(transform({number_texts}, term -> {head}))"
    compressed_terms = (
        f"zip_with({number_texts}, heads, (term, head) -> {compressed_term})"
    )
    return f"transform({heads}, heads -> {compressed_terms})[0]"


def truncated_sum(
    terms: Mapping[str, int], scale: int, format_expr: str | None = None
) -> str:
    """Compute an exact weighted sum in units of ``10 ** -scale``, truncated toward zero.

    ``terms`` maps expressions to integer weights. They must be numeric strings, or doubles
    formatted by ``format_expr``, which refers to each as ``term``. No decimal type is wide enough
    for terms such as 1e300, 0.005 and -1e300, so they are added digit by digit. This is slow and
    intended as a fallback for the rare rows that miss the fast path in ``rounded``. The result is
    null if it exceeds 28 digits.
    """
    terms_array = f"array({', '.join(terms)})"
    number_texts = (
        f"transform({terms_array}, term -> {format_expr})"
        if format_expr
        else compress_exponent_gaps(terms_array)
    )
    exponent = "nvl(try_cast(regexp_extract(spelled, '[eE]([^ ]+)') AS BIGINT), 0)"
    integer_digit_count = r"length(regexp_extract(spelled, r'\A[ +-]*(\d*)'))"
    weights = ", ".join(map(str, terms.values()))
    parsed = rf"""transform(
        {number_texts},
        (spelled, n) -> named_struct(
            'factor', array({weights})[n] * IF(spelled RLIKE r'\A *-', -1, 1),
            'first_place', {exponent} + {integer_digit_count} + {scale - 1},
            'figures', regexp_extract_all(regexp_extract(spelled, '[^eE]*', 0), r'\d', 0)))"""
    # One (position relative to the unit, signed value) pair per digit. The two zero-valued
    # sentinels mark the boundary between the integer and fractional parts.
    sorted_digits = f"""sort_array(array((0L, 0L), (-1L, 0L)) || flatten(transform({parsed}, number ->
        transform(number.figures, (figure, n) ->
            (number.first_place - n, number.factor * BIGINT(figure))))))"""

    # Sum the integer part from the most significant digit down. Once the accumulator overflows,
    # the remaining digits cannot cancel it out.
    shifted_acc = f"try_cast(so_far.col2 || 'E' || least(so_far.col1 - digit.col1, 99) AS {_UNSCALED_TYPE})"
    integer_part = f"""aggregate(
        reverse(filter(placed, digit -> digit.col1 >= 0)), (0L, try_cast('0' AS {_UNSCALED_TYPE})),
        (so_far, digit) ->
            (digit.col1 + 0, try_cast(IF(so_far.col2 = 0, 0, {shifted_acc}) + digit.col2 AS {_UNSCALED_TYPE}))
    ).col2"""

    # Sum the fractional part from the least significant digit up, in half units. The low bit is a
    # sticky bit: an odd number represents any value strictly between two integers.
    def propagate_carry(places: str) -> str:
        divisor = f"(2 * BIGINT(pow(10, least({places}, 9))))"
        return (
            f"2 * (so_far.col2 div {divisor}) + BIGINT(signum(so_far.col2 % {divisor}))"
        )

    doubled_fraction = f"""aggregate(
        filter(placed, digit -> digit.col1 < 0), ({_MIN_PLACE_SENTINEL}L, 0L),
        (so_far, digit) -> (digit.col1 + 0, {propagate_carry("digit.col1 - so_far.col1")} + 2 * digit.col2),
        so_far -> {propagate_carry("1")})"""
    doubled_total = f"transform(array({sorted_digits}), placed -> 2 * {integer_part} + {doubled_fraction})"
    return f"transform({doubled_total}, twice -> try_cast((twice - twice % 2) * 0.5 AS {_UNSCALED_TYPE}))[0]"


def rounded(
    estimate: str, exact: str, dtype: DecimalSpec, size: str | None = None
) -> str:
    """Round ``exact`` to ``dtype``; return null on overflow.

    Decimal conversion and arithmetic cost several times more than the rest of staging combined.
    The fast path therefore rounds ``estimate``, the same value in floating point, and ``exact`` is
    evaluated only for the few rows near a rounding tie or the type's limit. For a sum, pass the
    summed magnitudes of its terms as ``size``, since they bound the estimate's error.
    """
    units = f"({estimate}) * 1E{dtype.scale}"
    limit = f"9E{dtype.precision - dtype.scale - 1}"
    is_safe = f"abs({units} - rint({units})) < 0.4999D AND {size or f'abs({estimate})'} < {limit}"
    # An interval is the only way Spark can scale an integer to a decimal without a BigDecimal.
    scaled = f"INTERVAL '{10**-dtype.scale:f}' SECOND * BIGINT(rint({units}))"
    # Lambdas are interpreted, which excludes this projection from whole-stage codegen. Otherwise,
    # a dozen roundings fused with joins generate a method too large for the JVM to optimize.
    fallback = f"transform(array({exact}), value -> try_cast(value AS {dtype}))[0]"
    return f"IF({is_safe}, CAST({scaled} AS {dtype}), {fallback})"


def ratio(numerator: str, denominator: str, dtype: DecimalSpec) -> str:
    """Divide decimals or integers with exact rounding; return null if the denominator is 0.

    Spark's decimal division rounds once before the final cast, and its ``avg`` of small decimals
    uses floating point. Truncating to one guard digit avoids both problems.
    """
    guard_scale = dtype.scale + 1
    quotient = f"(({numerator}) * {10**guard_scale}BD) div nullif({denominator}, 0)"
    return f"try_cast({quotient} * 1E-{guard_scale}BD AS {dtype})"


def percent(part: str, total: str, dtype: DecimalSpec = PERCENT) -> str:
    return ratio(f"100BD * ({part})", total, dtype)


def exact_sum(measure: str, dtype: DecimalSpec = MONEY_SUM) -> str:
    """Return the exact sum of a trip measure with the scale of ``dtype``, or null if no values.

    Sums integers, which is several times faster than Spark's sum into a wide decimal. Use
    ``sum_of_sums`` to re-aggregate the results.
    """
    return from_units(f"sum({to_units(measure, dtype)})", dtype)


def to_units(measure: str, dtype: DecimalSpec) -> str:
    """Convert a trip measure to an integer number of its smallest units, such as cents."""
    return f"BIGINT(rint(DOUBLE({measure}) * 1E{dtype.scale}))"


def from_units(units: str, dtype: DecimalSpec) -> str:
    """Convert the result of ``to_units`` back to ``dtype``; return null on overflow."""
    return f"try_cast({units} * 1E-{dtype.scale}BD AS {dtype})"


def sum_or_zero(amount: str) -> str:
    return f"coalesce({exact_sum(amount)}, 0)"


def sum_of_sums(subtotal: str) -> str:
    return f"CAST(sum({subtotal}) AS {MONEY_SUM})"


def mean(measure: str, measure_dtype: DecimalSpec) -> str:
    """Return the exact mean of a trip measure to four extra decimal places, ignoring nulls."""
    precision, scale = measure_dtype
    total = exact_sum(measure, DecimalSpec(MONEY_SUM.precision, scale))
    return ratio(total, f"count({measure})", DecimalSpec(precision + 4, scale + 4))
