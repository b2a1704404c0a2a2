"""Column expressions that parse CSV lines with any number of fields inside the JVM.

Spark's CSV reader binds columns by position and requires one schema per scan. These expressions let a single
scan read files whose columns differ in number and order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# An unclosed quote extends to the end of the line. Possessive quantifiers keep matching linear in time
# and avoid stack overflows on long fields.
_FIELD_PATTERN = r'((?:"[^"]*+")*+(?:"[^"]*|[^,]*+)),'
_QUOTED_PREFIX_PATTERN = r'\A"((?:[^"]++|"")*+)"?'


def clean_line(line: Column) -> Column:
    """Strip the leading byte-order mark and trailing carriage returns from a line."""
    trimmed = F.rtrim(F.ltrim(line, F.lit(BYTE_ORDER_MARK)), F.lit("\r"))
    return F.when(
        line.startswith(BYTE_ORDER_MARK) | line.endswith("\r"), trimmed
    ).otherwise(line)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has an odd number of double quotes, e.g. because it was truncated mid-field."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count % 2 == 1


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain split as a fast path."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Fields with a single enclosing pair of quotes skip the regex."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(F.locate('"', field, 2) == F.length(field), F.replace(field, F.lit('"')))
        .otherwise(
            F.concat(unescaped, F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, ""))
        )
    )
