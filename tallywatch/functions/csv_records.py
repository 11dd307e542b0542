"""Strict parsing of individual CSV lines from untrusted files.

Spark's CSV reader pads short lines, closes unterminated quotes and parses "1d" as a number, so a
malformed line could pass as a valid record. These expressions accept only well-formed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.functions import ColumnOrName, as_column
from tallywatch.functions.text import has_text
from tallywatch.schemas import BOOLEAN, DOUBLE, STRING, build_schema

# Embedded quotes are escaped by doubling. The parser also reserves one character, which it may
# silently drop. Use a Unicode noncharacter for it instead of the default NUL.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": "\uffff"}

_FIELD = r'(?:[^,"]++|"[^"]*+")*+'
_QUOTED_FIELD = r'(?:"[^"]*+")++'
_WELL_FORMED_FIELD = rf'(?:{_QUOTED_FIELD}|[^,"]*+)'
_OPEN_QUOTE = r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+"'
_NUMBER = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"


def classify_line(line: ColumnOrName, schema: StructType) -> Column:
    """Classify a line as "record", "header", "blank", "open_quote" or "wrong_field_count"."""
    line = as_column(line)
    header_or_record = F.when(_is_header(line, schema), "header").otherwise("record")
    return (
        F.when(_has_field_count(line, _FIELD, len(schema)), header_or_record)
        .when(line.isNull() | ~has_text(line), "blank")
        .when(line.rlike(_OPEN_QUOTE), "open_quote")
        .otherwise("wrong_field_count")
    )


def split_line(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a record into a struct of unquoted strings. Return null for non-record lines.

    Empty fields become null. Unquoted fields that contain quotes, such as `Joe "Big" Diner`, are
    preserved verbatim. Spark's parser can alter those, so they are quoted and escaped first.
    Well-formed lines need only one regex match.
    """
    line = as_column(line)

    def normalize_quoting(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_WELL_FORMED_FIELD}\z"), field).otherwise(
            quoted
        )

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    normalized_line = (
        F.when(_is_header(line, schema), None)
        .when(_has_field_count(line, _WELL_FORMED_FIELD, len(schema)), line)
        .when(
            _has_field_count(line, _FIELD, len(schema)),
            F.concat_ws(",", F.transform(fields, normalize_quoting)),
        )
    )
    return F.from_csv(
        normalized_line,
        build_schema(**dict.fromkeys(schema.names, STRING)).toDDL(),
        CSV_QUOTING,
    )


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast the fields from `split_line` to the schema's types. Invalid values become null."""
    columns = []
    for field in schema:
        value = fields[field.name]
        if field.dataType == DOUBLE:
            value = F.when(value.rlike(_NUMBER), value.try_cast(DOUBLE))
        elif field.dataType == BOOLEAN:
            value = F.when(
                F.lower(value).isin("true", "false"), value.try_cast(BOOLEAN)
            )
        columns.append(value.alias(field.name))
    return columns


def _is_header(line: Column, schema: StructType) -> Column:
    return F.replace(line, F.lit('"')) == ",".join(schema.names)


def _has_field_count(line: Column, field_pattern: str, count: int) -> Column:
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{{count - 1}}}+\z")
