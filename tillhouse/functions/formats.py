"""Strict parsers for individual CSV lines and JSON documents.

``from_csv`` and ``from_json`` silently repair or accept some malformed input. These parsers return
null instead, so that callers can quarantine it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
    xxhash64,
)

from tillhouse.functions.sql import literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_LINE = literal(rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
_CSV_FIELD_AND_COMMA = literal(f"({_CSV_FIELD}),")
_CSV_OPEN_FIELD = literal(r'(?:^|,)"(?:[^"]++|"")*+\z')
_CSV_OPEN_LINE = literal(rf'^(?:{_CSV_FIELD},)*+"(?:[^"]++|"")*+\z')
_CSV_CLOSING_LINE = literal(rf'^(?:[^"]++|"")*+"(?:,{_CSV_FIELD})*+\r?\z')
_CSV_QUOTED_FIELD = literal(r'(?:^|,)"(?:[^"]++|"")*+"')

_JSON_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match starts where the previous one ended and advances to the next string value or number.
_NEXT_STRING_VALUE = (
    rf'\G((?:[^"]++|"{_JSON_STRING_REST}(?=\s*+:))*+)"({_JSON_STRING_REST})'
)
_NEXT_NUMBER = (
    rf'\G((?:"{_JSON_STRING_REST}|[^"\d-]++)*+)({_JSON_NUMBER})(?=\s*+[,\]}}])'
)
_STRING_MARKER = "'"
_SIMPLE_STRING = r'"[ -~&&[^"\\,:}]]{0,1000}+"'
_SIMPLE_MEMBER = f"{_SIMPLE_STRING}: ?+(?:{_SIMPLE_STRING}|{_JSON_NUMBER})"
_SIMPLE_OBJECT = rf"^\{{{_SIMPLE_MEMBER}(?:, ?+{_SIMPLE_MEMBER})*+\}}\z"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def csv_fields(line: str) -> Column:
    """Split a CSV line into fields, or return null if a quoted field is malformed.

    A quoted field must end with its closing quote, and quotes inside it are escaped by doubling.
    Backslashes, and quotes inside an unquoted field, are treated as literal characters.
    """
    return expr(f"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE {_CSV_LINE} THEN transform(
                regexp_extract_all({line} || ',', {_CSV_FIELD_AND_COMMA}, 1),
                field -> if(
                    startswith(field, '"'),
                    replace(substring(field, 2, length(field) - 2), '""', '"'),
                    field))
        END""")


def ends_inside_quotes(line: str) -> Column:
    """Check whether a CSV line ends in an unclosed quoted field, even after a malformed field."""
    is_open = f"{line} RLIKE {_CSV_OPEN_FIELD} AND NOT {line} RLIKE {_CSV_LINE}"
    return expr(f"""contains({line}, '"') AND {is_open}""")


def toggles_quoting(line: str) -> Column:
    """Check whether a CSV line could start or end a multiline record."""
    odd = f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""
    return expr(
        f"{odd} AND ({line} RLIKE {_CSV_OPEN_LINE} OR {line} RLIKE {_CSV_CLOSING_LINE})"
    )


def has_unquoted_line_break(record: str) -> Column:
    """Check whether a CSV record has a line break in an unquoted field."""
    return expr(f"regexp_replace({record}, {_CSV_QUOTED_FIELD}, '')").rlike(
        r"\n|\r(?!\z)"
    )


def encode_json_tokens(text: str) -> Column:
    """Quote every JSON number verbatim and prefix every string value with a marker.

    The result is valid JSON if and only if ``text`` is. Parse its fields as strings and decode them
    with :func:`json_text` or :func:`json_string` to avoid converting numbers to doubles.
    """
    marked_json = regexp_replace(text, _NEXT_STRING_VALUE, f'$1"{_STRING_MARKER}$2')
    return regexp_replace(marked_json, _NEXT_NUMBER, '$1"$2"')


def json_string(field: str) -> Column:
    """Decode a string field from :func:`encode_json_tokens`; return null for other JSON types."""
    return when(col(field).startswith(_STRING_MARKER), substr(field, lit(2)))


def json_text(field: str) -> Column:
    """Decode a field from :func:`encode_json_tokens` as text, regardless of its JSON type."""
    return coalesce(json_string(field), col(field))


def is_simple_json(text: str) -> Column:
    """Check for a valid JSON object of only numbers and strings without escapes or delimiters."""
    return col(text).rlike(_SIMPLE_OBJECT)


def parse_simple_json_object(text: str, names: Sequence[str]) -> Column:
    """Parse an object that satisfies :func:`is_simple_json` by splitting on its delimiters.

    Equivalent to :func:`encode_json_tokens` followed by :func:`parse_json_object`, but several
    times faster.
    """

    def field_sql(name: str) -> str:
        key = literal(f'"{name}":')
        token = (
            f"btrim(substring_index(substring_index({text}, {key}, -1), ',', 1), ' }}')"
        )
        encoded = (
            f"""btrim(replace(':' || {token}, ':"', {literal(_STRING_MARKER)}), ':"')"""
        )
        return f"if(contains({text}, {key}), {encoded}, NULL) AS {name}"

    return expr(
        f"struct({', '.join(map(field_sql, names))}, string(NULL) AS _unparsed)"
    )


def parse_json_object(text: str, schema: str) -> Column:
    """Parse text into a struct with ``schema``; return null unless it is exactly one JSON object.

    Spark stops parsing after the first object. To detect trailing content, the text is also parsed
    as the first element of an array whose second element must be a sentinel. The sentinel is the
    hash of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"seal":'), sentinel.cast("string"), lit("}]")
    )
    items = from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON)
    is_single_value = get(items, 1)["seal"] == sentinel.cast("string")
    starts_with_brace = col(text).rlike(r"^\s*+\{")
    parsed = array(from_json(text, f"{schema}, _unparsed string", _STRICT_JSON))
    valid_documents = F.filter(parsed, lambda document: document["_unparsed"].isNull())
    return when(starts_with_brace & is_single_value, get(valid_documents, 0))
