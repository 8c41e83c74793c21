"""Strict, type-preserving parsing of JSON objects with Spark's built-in `from_json`.

Validation must distinguish `7` from `"7"`, null from a missing key, and a single object from one
with trailing garbage. `from_json` with string fields does none of that, and variant fields are slower
and still ignore trailing garbage. Three preprocessing steps make this possible in a single parse:

* A marker space is inserted after every quote that delimits a string. After a closing quote it is
  insignificant whitespace; after an opening quote it becomes the string's first character.
* Null values are then replaced with the string `"null"`, which has no marker.
* A sentinel member, `"end"`, is inserted before the final brace. Input cannot spoof this key,
  because all input keys start with the marker, and it is only parsed if there is no trailing content.

Values are returned as *tokens*: the marker plus the text for a JSON string, compact JSON for any other
value, and SQL null for a missing key. The `as_*` functions convert tokens to typed columns.
Unquoted `NaN`, `Infinity` and `-Infinity` are parsed as numbers, and duplicate keys resolve to the
last value. An escaped lone surrogate, which UTF-8 cannot encode, is replaced with U+FFFD followed by
its four hex digits, so distinct strings stay distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    inline_outer,
    is_valid_utf8,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    to_json,
    when,
)

from scanlane.session import spread

_STRING_MARKER = " "
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
_NULL_VALUE_PATTERN = r'\G((?:"[^"]*+"|[^":]++|:(?!\s*+null))*+:\s*+)null'
_QUOTED_STRING_PATTERN = r'(?:(") |")((?:[^"\\]++|\\.)*+)"'
_HIGH = "d[89ab][0-9a-f]{2}"
_LOW = "d[c-f][0-9a-f]{2}"
_LONE_SURROGATE_PATTERN = (
    rf"\\u(?i:(?={_HIGH}(?!\\u{_LOW}))|(?={_LOW})(?<!\\u{_HIGH}\\u))"
)
_NUMERIC_STRING_PATTERN = (
    r"(?i)\A [+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?|inf|infinity|nan)\z"
)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    text = data.cast("string")
    return when(is_valid_utf8(text), text)


def parse_fields(df: DataFrame, text: Column, keys: Sequence[str]) -> DataFrame:
    """Add a `<key>_token` column per key and `is_object`, which is true if `text` is exactly one JSON object."""
    schema = ", ".join(f"`{_STRING_MARKER}{key}` string" for key in keys)
    parsed = from_json(
        "_marked", f"{schema}, end boolean, corrupt string", _JSON_OPTIONS
    )
    well_formed = F.filter(
        array(parsed), lambda doc: doc["end"] & doc["corrupt"].isNull()
    )
    token_names = [f"{key}_token" for key in keys]
    # Downstream filters are not pushed through a generator, so predicate pushdown cannot duplicate the parse.
    fields = inline_outer(well_formed).alias(*token_names, "_end", "_corrupt")
    return (
        _with_marked_json(df, text)
        .select(*df.columns, fields)
        .select(*df.columns, *token_names, col("_end").isNotNull().alias("is_object"))
    )


def parse_members(df: DataFrame, text: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Parse like `parse_fields` and also extract all top-level members, which is slower.

    Members are returned in the `key_tokens` and `value_tokens` arrays in reverse order, including duplicate keys.
    """
    wrapped = concat(lit('{"members":'), "_marked", lit("}"))
    parsed = from_json(
        wrapped, "members map<string,string>, corrupt string", _JSON_OPTIONS
    )
    well_formed = F.filter(
        array(parsed),
        lambda doc: doc["members"]["end"].isNotNull() & doc["corrupt"].isNull(),
    )
    members = col("_members")
    member_arrays = (
        reverse(F.slice(extract(members), 1, array_size(extract(members)) - 1))
        for extract in (map_keys, map_values)
    )
    tokens = {
        f"{key}_token": get(
            "value_tokens",
            array_position("key_tokens", _STRING_MARKER + key).cast("int") - 1,
        )
        for key in keys
    }
    return (
        _with_marked_json(df, text)
        .select(*df.columns, inline_outer(well_formed).alias("_members", "_corrupt"))
        .select(
            *df.columns,
            inline(array(struct(*member_arrays))).alias("key_tokens", "value_tokens"),
        )
        .withColumns({**tokens, "is_object": col("key_tokens").isNotNull()})
    )


def token_column(key: str) -> Column:
    """Return the token column that `parse_fields` or `parse_members` adds for `key`."""
    return col(f"{key}_token")


def _with_marked_json(df: DataFrame, text: Column) -> DataFrame:
    """Add `_marked`, the preprocessed JSON text, which is null if the input is clearly not a JSON object."""
    raw = col("_raw")
    normalized = col("_plain")
    marked = col("_marked")

    # Rewrite escaped backslashes and quotes as Unicode escapes so every remaining quote delimits a string.
    trimmed = expr("trim(trailing ' \t\r\n' from _raw)")
    reescaped = replace(trimmed, lit("\\\\"), lit("\\u005c"))
    reescaped = replace(reescaped, lit('\\"'), lit("\\u0022"))
    reescaped = regexp_replace(reescaped, _LONE_SURROGATE_PATTERN, "�")
    is_normalized = raw.endswith("}") & ~raw.contains("\\")

    # Reject +INF, -INF and +Infinity, which Spark would otherwise accept as numbers.
    may_have_inf = normalized.contains("INF") | normalized.contains("+I")
    has_invalid_inf = may_have_inf & regexp_replace(normalized, '"[^"]*+"', "").rlike(
        r"INF|\+I"
    )
    unclosed = substr(
        normalized.cast("binary"), lit(1), octet_length(normalized) - 1
    ).cast("string")
    with_markers = replace(unclosed, lit('"'), lit('"' + _STRING_MARKER))

    nulls_quoted = regexp_replace(marked, _NULL_VALUE_PATTERN, '$1"null"')
    members = when(marked.contains("null"), nulls_quoted).otherwise(marked)
    sentinel = when(marked.contains('"'), ',"end":true}').otherwise('"end":true}')
    return (
        spread(df)
        .withColumn("_raw", text)
        .withColumn("_plain", when(is_normalized, raw).otherwise(reescaped))
        .withColumn(
            "_marked", when(normalized.endswith("}") & ~has_invalid_inf, with_markers)
        )
        .withColumn("_marked", concat(members, sentinel))
    )


def is_string(value: Column) -> Column:
    """Check whether a token is a JSON string."""
    return value.startswith(_STRING_MARKER)


def json_type(value: Column) -> Column:
    """Return a token's JSON type: string, number, boolean, null, array or object."""
    return (
        when(is_string(value), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value == "null", "null")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other value."""
    return when(is_string(value), substr(value, lit(2)))


def as_text(value: Column) -> Column:
    """Return a JSON string or integer as text, or null for any other value."""
    return as_string(value).when(value.rlike(r"\A-?[0-9]+\z"), value)


def as_literal(value: Column) -> Column:
    """Return the text of a non-string value, stripping the quotes that Spark adds around NaN."""
    return when(value.startswith('"'), btrim(value, lit('"'))).when(
        ~is_string(value), value
    )


def as_json(value: Column) -> Column:
    """Serialize a token as JSON, reverting the preprocessing inside arrays and objects as well."""
    quoted = btrim(to_json(array(as_string(value))), lit("[]"))
    restored = regexp_replace(value, _QUOTED_STRING_PATTERN, "$1$2$1")
    return when(is_string(value), quoted).otherwise(restored)


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    return as_literal(value).try_cast("double")


def as_numeric(value: Column) -> Column:
    """Return a JSON number or numeric string as a double, or null for any other value.

    The regex rejects strings that a plain cast would accept, such as padded values, `1.5d` and `0x1p3`.
    A signed `nan` is the only string that matches the regex but fails the cast.
    """
    cast_value = coalesce(value.try_cast("double"), lit(float("nan")))
    return coalesce(
        as_number(value), when(value.rlike(_NUMERIC_STRING_PATTERN), cast_value)
    )
