"""Parse cleaned strings into numbers, timestamps and booleans. Invalid values become null.

Spark's casts are too permissive for a warehouse: they accept ``2024`` as a date, drop time zones
and allow non-ASCII digits. Every cast is therefore guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions.sql import literal, literals

AMOUNT_TYPE = "decimal(12,2)"

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "1", "yes", "y")
FALSE_VALUES = ("false", "f", "0", "no", "n")

# Match a subset of the values guaranteed to parse: small amounts and days up to the 28th.
SAFE_AMOUNT_PATTERN = r"\d{1,9}+(?:\.\d{1,9}+)?+"
SAFE_TIMESTAMP_PATTERN = (
    r"[1-9]\d\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?+"
)

_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER = literal(rf"^[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})?\z")
# Zero with any exponent, or an exponent so negative that a cast would take minutes.
_ZERO_OR_UNDERFLOW = literal(
    rf"^[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_DIGITS}[eE]-0*+\d{{5,}})\z"
)
_PLAIN_DECIMAL = literal(r"^[+-]?\d++(?:\.\d++)?\z")
_TIME = literal(r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z")


def number_sql(text: str) -> str:
    """Return :func:`read_number` as a SQL fragment, for use in data quality rules."""
    return f"""coalesce(
        CASE WHEN {text} RLIKE {_NUMBER} THEN try_cast({text} AS {AMOUNT_TYPE}) END,
        CASE WHEN {text} RLIKE {_ZERO_OR_UNDERFLOW} THEN cast(0 AS {AMOUNT_TYPE}) END)"""


def time_sql(text: str) -> str:
    """Return :func:`read_time` as a SQL fragment, for use in data quality rules."""
    return f"CASE WHEN {text} RLIKE {_TIME} THEN try_cast({text} AS timestamp_ntz) END"


def read_number(text: str) -> Column:
    """Parse a decimal like ``+5``, ``.5`` or ``1E1``, rounded half away from zero to two places."""
    return expr(number_sql(text))


def read_time(text: str) -> Column:
    """Parse a timestamp without a time zone.

    Accepts ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``.
    """
    return expr(time_sql(text))


def read_flag(text: str) -> Column:
    """Parse a boolean from any of the accepted strings, ignoring case."""
    return expr(f"""
        CASE
            WHEN lower({text}) IN ({literals(TRUE_VALUES)}) THEN true
            WHEN lower({text}) IN ({literals(FALSE_VALUES)}) THEN false
        END""")


def read_exact_flag(text: str) -> Column:
    """Parse a boolean, accepting only the exact strings ``True`` and ``False``."""
    return expr(f"CASE {text} WHEN 'True' THEN true WHEN 'False' THEN false END")


def shortest_text(amount: str) -> Column:
    """Format an amount without trailing fractional zeros, e.g. ``3``, ``120`` or ``-0.5``."""
    return expr(_strip_trailing_zeros(f"cast({amount} AS {AMOUNT_TYPE})"))


def standard_spelling(text: str) -> Column:
    """Normalize timestamp and decimal strings to a canonical form.

    Decimals are rounded to six places. Other strings are unchanged.
    """
    return expr(_normalize_value_sql(text))


def normalize_values(array_col: str) -> Column:
    """Apply :func:`standard_spelling` to each element of an array."""
    return expr(f"transform({array_col}, _text -> {_normalize_value_sql('_text')})")


def _normalize_value_sql(text: str) -> str:
    decimal = _strip_trailing_zeros(f"try_cast({text} AS decimal(38,6))")
    # Signs and digits sort before ':', so the first branch short-circuits most IDs and words.
    return f"""CASE
        WHEN {text} >= ':' THEN {text}
        WHEN {text} RLIKE {_PLAIN_DECIMAL}
            THEN coalesce({decimal}, {_round_decimal_string(text)})
        WHEN {time_sql(text)} IS NOT NULL THEN rpad(replace({text}, 'T', ' '), 19, ' 00:00:00')
        ELSE {text}
    END"""


def _round_decimal_string(text: str) -> str:
    """Build SQL to round a plain decimal string too large for any decimal type to six places."""
    fraction = f"if(contains({text}, '.'), substring_index({text}, '.', -1), '')"
    integer_part = f"trim(LEADING '+-' FROM substring_index({text}, '.', 1))"
    unscaled_digits = f"'0' || {integer_part} || rpad({fraction}, 6, '0')"
    # To round up, increment the last non-nine digit and replace the trailing nines with zeros.
    prefix = "trim(TRAILING '9' FROM _digits)"
    incremented = (
        f"left({prefix}, length({prefix}) - 1) || string(int(right({prefix}, 1)) + 1)"
    )
    should_round_up = f"substring({fraction}, 7, 1) >= '5'"
    rounded = (
        f"if({should_round_up}, rpad({incremented}, length(_digits), '0'), _digits)"
    )
    scaled = "trim(LEADING '0' FROM overlay(_digits PLACING '.' FROM length(_digits) - 5 FOR 0))"
    rounded_array = f"transform(array({unscaled_digits}), _digits -> {rounded})"
    unsigned = _strip_trailing_zeros(
        f"transform({rounded_array}, _digits -> {scaled})[0]"
    )
    return f"if(startswith({text}, '-'), '-', '') || {unsigned}"


def _strip_trailing_zeros(decimal: str) -> str:
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM cast({decimal} AS string)))"
