"""Normalization of raw string values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    expr,
    initcap,
    lit,
    regexp_extract_all,
    transform,
)

from tillhouse.functions.sql import literal, literals

# Placeholders that spreadsheets and export tools use for missing values.
MISSING_VALUE_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_MISSING_VALUE_LITERALS = literals(("", *MISSING_VALUE_TOKENS))
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def as_delivered(cell: str) -> Column:
    """Convert empty strings and missing-value tokens to null, leaving other values unchanged."""
    return expr(f"CASE WHEN {cell} NOT IN ({_MISSING_VALUE_LITERALS}) THEN {cell} END")


def tidy(cell: str) -> Column:
    """Trim whitespace, returning null for blank strings and exact missing-value tokens.

    This is not idempotent, so apply it only once: ``' N/A '`` becomes ``'N/A'``, which a second
    pass would convert to null. Values that start and end with visible ASCII skip the trim, which
    costs about three times as much as that check.
    """
    return expr(f"""
        CASE
            WHEN {cell} IN ({_MISSING_VALUE_LITERALS}) THEN NULL
            WHEN {cell} >= '!' AND {cell} <= '~'
                AND substring(binary({cell}), -1) >= binary('!')
                AND substring(binary({cell}), -1) <= binary('~') THEN {cell}
            ELSE nullif(btrim({cell}, {literal(WHITE_SPACE)}), '')
        END""")


def strip_carriage_return(line: str) -> Column:
    """Remove the trailing carriage return, if any, left by splitting on line feeds."""
    return expr(
        rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters, so that ``b2b pop-up`` becomes ``B2B Pop-Up``."""
    tokens = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def id_pattern(prefix: str, min_digits: int) -> str:
    """Build a regex matching a full ID: ``prefix`` and at least ``min_digits`` ASCII digits."""
    return rf"^{prefix}[0-9]{{{min_digits},}}\z"
