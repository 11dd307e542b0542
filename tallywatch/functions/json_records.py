"""Serialize and parse flat records as JSON messages.

The wire format is strict JSON with one extension: NaN and the infinities are unquoted literals.
Spark's JSON reader is more lenient (it accepts trailing text, single quotes, quoted "NaN" and +INF)
and reformats numbers in string fields, while its writer quotes non-finite values. The expressions
here correct for these differences.
"""

import math
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from tallywatch.functions import ColumnOrName, any_of, as_column, holds, alias_columns
from tallywatch.schemas import BOOLEAN, DOUBLE, STRING, columns_of_type, build_schema

# Markers inserted into a message before parsing. They are random so producers cannot spoof them.
_END_MARKER = f"_{token_hex(8)}"
_NUMBER_MARKER = token_hex(8)

_CORRUPT_RECORD_COLUMN = "_rejected_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_WHITESPACE = r"[ \t\r\n]*+"
_EMPTY_OBJECT = rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z"
_FINAL_BRACE = rf"\}}{_WHITESPACE}\z"
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_NEXT_NUMBER = (
    r'\G((?:[^"\dNI-]++|"(?:[^"\\]++|\\.)*+")*+)(NaN|-?Infinity|-?\d[\d.eE+-]*+)'
)
_MARKED_NUMBER = rf'"?{_NUMBER_MARKER}([^"]*+)"?'
_LOOSE_INFINITY = r"INF|\+Inf"

# Matches string field values that Spark may have reformatted: numbers, or nested values with them.
_REFORMATTED_VALUE = r'\A(?:[\[{"]|(?:0|-?\d++\.[\dE-]++)\z)'

# Maps a value's first character to its JSON type, after strings have been prefixed with "s".
_TYPE_BY_INITIAL = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def encode_record(schema: StructType) -> Column:
    """Serialize the schema's columns as a JSON object, including null fields."""
    text = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"})
    double_cols = columns_of_type(schema, DOUBLE)
    quoted_non_finite = rf'([{{,]"(?:{"|".join(double_cols)})":)"(NaN|-?Infinity)"'
    has_non_finite = any_of(map(_is_non_finite, double_cols))
    return F.when(
        has_non_finite, F.regexp_replace(text, quoted_non_finite, "$1$2")
    ).otherwise(text)


def add_end_marker(value: ColumnOrName) -> Column:
    """Decode a message's bytes and insert an end marker field before the final brace.

    The parser reaches the marker only if that brace closes the outermost object, so its presence
    proves that the message is exactly one object. Typical messages need no regex matching.
    """
    text = as_column(value).cast("string")
    marker = f'"{_END_MARKER}":true}}'
    unclosed = F.substring(value, 1, F.octet_length(value) - 1).cast("string")
    has_invalid_infinity = F.regexp_replace(text, _STRING_TOKEN, "").rlike(
        _LOOSE_INFINITY
    )
    return (
        F.when(~F.is_valid_utf8(text), None)
        .when(
            (text.contains("INF") | text.contains("+Inf")) & has_invalid_infinity, None
        )
        .when(
            text.startswith('{"') & text.endswith("}"),
            F.concat(unclosed, F.lit(f",{marker}")),
        )
        .when(text.rlike(_EMPTY_OBJECT), f"{{{marker}")
        .otherwise(F.regexp_replace(text, _FINAL_BRACE, f",{marker}"))
    )


def parse_record(marked_json: Column, schema: StructType) -> Column:
    """Parse the output of `add_end_marker`. Pass the result to `validate_record`."""
    internal_fields = build_schema(
        **{_END_MARKER: BOOLEAN, _CORRUPT_RECORD_COLUMN: STRING}
    )
    return F.from_json(
        marked_json, StructType([*schema, *internal_fields]), _STRICT_JSON_OPTIONS
    )


def validate_record(marked_json: Column, parsed: Column, schema: StructType) -> Column:
    """Return the record as a struct, or null unless the message is one complete JSON object.

    A type mismatch nulls only the affected field. Numbers in string fields keep their original
    formatting. Only messages with errors or ambiguous values are reparsed, with each unquoted
    number converted to a marked string, which preserves its formatting and distinguishes NaN from
    "NaN". Both input columns are referenced many times, so they should be plain column references.
    """
    string_cols = columns_of_type(schema, STRING)
    double_cols = columns_of_type(schema, DOUBLE)
    fields = {
        name: parsed[name]
        for name in (*schema.names, _END_MARKER, _CORRUPT_RECORD_COLUMN)
    }
    is_non_finite = {name: _is_non_finite(fields[name]) for name in double_cols}
    maybe_reformatted = holds(
        any_of(fields[name].rlike(_REFORMATTED_VALUE) for name in string_cols)
    )
    needs_reparse = any_of(
        [
            fields[_CORRUPT_RECORD_COLUMN].isNotNull(),
            *is_non_finite.values(),
            maybe_reformatted,
        ]
    )

    def correct_fields(raw_fields: Column) -> Column:
        is_quoted = {
            name: is_non_finite[name] & ~raw_fields[name].startswith(_NUMBER_MARKER)
            for name in double_cols
        }
        updates = {
            name: F.regexp_replace(raw_fields[name], _MARKED_NUMBER, "$1")
            for name in string_cols
        }
        updates |= {
            name: F.when(~is_quoted[name], fields[name]) for name in double_cols
        }
        error = F.coalesce(
            fields[_CORRUPT_RECORD_COLUMN],
            F.when(any_of(is_quoted.values()), "quoted number"),
        )
        return F.struct(
            *alias_columns(fields | updates | {_CORRUPT_RECORD_COLUMN: error})
        )

    is_object = F.from_json(
        marked_json, build_schema(**{_END_MARKER: BOOLEAN}), _STRICT_JSON_OPTIONS
    )[_END_MARKER]
    with_number_markers = F.regexp_replace(
        marked_json, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )
    string_schema = build_schema(
        **dict.fromkeys([*string_cols, *double_cols, _END_MARKER], STRING)
    )
    reparsed = F.transform(
        F.array(F.from_json(with_number_markers, string_schema, _STRICT_JSON_OPTIONS)),
        correct_fields,
    )[0]
    return F.when(fields[_END_MARKER] & ~needs_reparse, parsed).when(
        is_object, reparsed
    )


def has_wrong_type(record: Column) -> Column:
    """Check whether a `validate_record` result had a field nulled by a type mismatch."""
    return record[_CORRUPT_RECORD_COLUMN].isNotNull()


def parse_fields(value: ColumnOrName) -> Column:
    """Parse a message into a map without a schema. Pass the result to `get_field_entries`."""
    return F.from_json(
        _mark_strings(add_end_marker(value)),
        MapType(STRING, STRING),
        _STRICT_JSON_OPTIONS,
    )


def get_field_entries(parsed: Column) -> Column:
    """Return a valid message's top-level fields as an array of entries for `describe_field`.

    Duplicate keys keep their last value.
    """
    keys, count = F.map_keys(parsed), F.size(parsed)
    entries = F.slice(F.map_entries(parsed), 1, count - 1)
    last_per_key = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, count), entry.key
        ),
    )
    deduplicated = F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
        last_per_key
    )
    return F.when(F.try_element_at(keys, F.lit(-1)) == f"s{_END_MARKER}", deduplicated)


def describe_field(entry: Column) -> list[Column]:
    """Return the `field_name` and `json_type` columns for an entry from `get_field_entries`."""
    json_type = F.when(entry["value"].isNull(), "null")
    for initial, type_name in _TYPE_BY_INITIAL.items():
        json_type = json_type.when(entry["value"].startswith(initial), type_name)
    return [
        F.substr(entry["key"], F.lit(2)).alias("field_name"),
        json_type.otherwise("number").alias("json_type"),
    ]


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with "s" so that "1" and 1 stay distinct when parsed as strings."""
    return F.regexp_replace(text, _STRING_TOKEN, '"s$1')


def _is_non_finite(number: ColumnOrName) -> Column:
    """Check whether the number is infinite or NaN, which Spark orders above infinity."""
    return holds(F.abs(number) >= math.inf)
