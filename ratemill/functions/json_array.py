"""Parse a response body as a strict JSON array of flat records using Spark's JSON parser.

`from_json` alone is not enough: it ignores trailing text after the first value, fails the whole
array on one mistyped or oversized value, rounds unquoted numbers through a double, and returns
booleans and nested values as strings. The workarounds here add little overhead for a typical body.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxStringLen": str(2**31 - 1),
}
# Randomly generated so that it cannot appear in a response body.
_SENTINEL = f"seal{secrets.token_hex(8)}"
# The parser rejects numbers over 1,000 characters, nesting over 1,000 levels, and very long keys.
_PARSER_LIMIT = 900

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_BOOLEAN_OR_NESTED_PATTERN = r"[tf\[{]"
# In valid JSON, a quote after a word character ends a string, and a following colon makes it a key.
_KEY_END_PATTERN = r'\w"\s*+:\s*+'
_SPECIAL_VALUE_PATTERN = (
    rf':(?!")\s*+(?:{_BOOLEAN_OR_NESTED_PATTERN}|-?\d++[.eE]|-?\d{{19}})'
)
# Matches everything up to the next string that is neither a key nor a key's value.
_STRING_ELEMENT_PREFIX_PATTERN = (
    rf'\G(?:[^"]++|{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN})?+)*+'
)
_TOKEN_PATTERN = rf'(?s){_STRING_PATTERN}(?:[ \t\n\r]*+:)?+|".*+|[\[\]{{}},:]|{_NUMBER_PATTERN}|[^"\[\]{{}},:\d-]++|.'


def parse_string_records(body: Column, keys: Sequence[str]) -> Column:
    """Parse `body` into an array of string-field structs; null unless it is exactly a JSON array.

    Non-object elements are null, as are fields that are missing or are neither a string nor a
    number. Keys are case-sensitive, and the last occurrence of a duplicate key is used.
    """
    record_schema = "struct<" + ", ".join(f"`{key}`: string" for key in keys) + ">"
    normalized = _normalize_values(body)

    # Blank out string elements: after splitting, one containing JSON would look like an object.
    blanked = regexp_replace(
        normalized, f"({_STRING_ELEMENT_PREFIX_PATTERN}){_STRING_PATTERN}", '$1""'
    )
    parsed_per_element = transform(
        _parse_string_elements(blanked),
        lambda element: when(
            element.startswith("{"), from_json(element, record_schema)
        ),
    )
    return coalesce(
        _parse_strict_array(record_schema, normalized, keys[0]), parsed_per_element
    )


def array_length(body: Column) -> Column:
    """Return the number of elements, or null unless `body` is exactly a JSON array."""
    return array_size(_parse_string_elements(body))


def split_elements(body: Column) -> Column:
    """Split a JSON array into elements that `element_json` can serialize individually.

    Elements are stored as variants to preserve their JSON type, falling back to raw strings if
    duplicate keys or size limits prevent that.
    """

    def with_string_fallback(variants: Column) -> Column:
        raw_elements = when(
            variants.isNull(), _split_at_depth(_tokenize(body), 1, "[],")
        )
        return struct(variants.alias("values"), raw_elements.alias("texts"))

    return _evaluate_once(
        try_parse_json(body).try_cast("array<variant>"), with_string_fallback
    )


def element_json(elements: Column, position: Column) -> Column:
    """Return the JSON string of the element at `position` in the output of `split_elements`."""
    return coalesce(
        to_json(get(elements["values"], position)),
        btrim(get(elements["texts"], position + 1), lit(" \t\n\r")),
        lit("null"),
    )


def _parse_string_elements(body: Column) -> Column:
    """Parse `body` as a strict string array, retrying truncated if it exceeds the parser limits."""

    def parse(text: Column) -> Column:
        is_retryable = (length(text) > _PARSER_LIMIT) & text.rlike(
            r"(?s)\A\s*+\[.*\]\s*+\z"
        )
        fallback = when(
            is_retryable,
            _parse_strict_array("string", _truncate_to_parser_limits(text)),
        )
        return coalesce(_parse_strict_array("string", text), fallback)

    return _evaluate_once(body, parse)


def _parse_strict_array(
    element_type: str, body: Column, key: str | None = None
) -> Column:
    """Parse `body` as an array of `element_type`; null if it is malformed or has trailing content.

    The body is wrapped in an envelope as the first of two arrays. The second holds the sentinel
    (under `key` for record elements), which is found there only if the body is exactly one value.
    """
    sentinel_json = f'{{"{key}":"{_SENTINEL}"}}' if key else f'"{_SENTINEL}"'
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), body, lit(f",[{sentinel_json}]]}}")),
        f"{_SENTINEL} array<array<{element_type}>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        trailer = get(get(parsed[_SENTINEL], 1), 0)
        is_valid = parsed["damaged"].isNull() & (
            (trailer[key] if key else trailer) == _SENTINEL
        )
        return when(is_valid, get(parsed[_SENTINEL], 0))

    return _evaluate_once(envelope, unwrap)


def _truncate_to_parser_limits(body: Column) -> Column:
    """Remove content that exceeds the parser's size limits, none of which a record needs.

    Oversized keys and unquoted numbers are replaced with placeholders. Values nested too deeply
    become null and are only checked for balanced brackets.
    """

    def truncate_token(token: Column) -> Column:
        return (
            when(length(token) <= _PARSER_LIMIT, token)
            .when(token.rlike(rf"\A{_STRING_PATTERN}\s*+:\z"), '"":')
            .when(token.rlike(rf"\A{_NUMBER_PATTERN}\z"), " 0 ")
            .otherwise(token)
        )

    segments = _split_at_depth(
        transform(_tokenize(body), truncate_token), _PARSER_LIMIT, "[]{}"
    )
    return array_join(F.filter(segments, lambda _, index: index % 2 == 0), " null ")


def _tokenize(body: Column) -> Column:
    return regexp_extract_all(body, lit(_TOKEN_PATTERN), 0)


def _split_at_depth(tokens: Column, depth: int, delimiters: str) -> Column:
    """Split `tokens` into strings on the `delimiters` of containers at `depth` (1-based)."""

    def scan_token(acc: Column, token: Column) -> Column:
        token_depth = acc["depth"] + token.isin("[", "{").cast("int")
        is_split_point = (token_depth == depth) & token.isin(*delimiters)
        split_points = when(
            is_split_point, array_append(acc["cuts"], acc["place"])
        ).otherwise(acc["cuts"])
        next_depth = token_depth - token.isin("]", "}").cast("int")
        next_position = acc["place"] + 1
        return struct(
            next_position.alias("place"),
            next_depth.alias("depth"),
            split_points.alias("cuts"),
        )

    def split_tokens(tokens: Column) -> Column:
        def join_between(start: Column, end: Column) -> Column:
            return array_join(F.slice(tokens, start + 1, end - start - 1), "")

        def build_segments(acc: Column) -> Column:
            starts = array_prepend(acc["cuts"], 0)
            return zip_with(
                starts, array_append(acc["cuts"], acc["place"]), join_between
            )

        initial_state = expr(
            "struct(1 AS place, 0 AS depth, CAST(array() AS ARRAY<INT>) AS cuts)"
        )
        return aggregate(tokens, initial_state, scan_token, build_segments)

    return _evaluate_once(tokens, split_tokens)


def _normalize_values(body: Column) -> Column:
    """Quote numeric values, and set keys with boolean or nested values to null."""
    quoted = regexp_replace(body, f"({_KEY_END_PATTERN})({_NUMBER_PATTERN})", '$1"$2"')
    normalized = regexp_replace(
        quoted, f"({_KEY_END_PATTERN})(?={_BOOLEAN_OR_NESTED_PATTERN})", '$1null,"":'
    )
    return when(body.rlike(_SPECIAL_VALUE_PATTERN), normalized).otherwise(body)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]
