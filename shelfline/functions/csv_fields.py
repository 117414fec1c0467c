"""Parsing CSV lines held in a column, with built-in expressions only.

Spark's own CSV reader splits a line into text fields. Each field is then converted to its declared type with ``try_cast``-style
functions, so a value that does not fit gives null instead of an error and
the caller can tell a bad value (non-empty text, null result) from an empty
field (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, IntegerType,
                               LongType, StringType)

FIELD_OPTIONS = {
    "quote": '"', "escape": '"', "columnNameOfCorruptRecord": "malformed",
    "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
}
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Numbers are checked by pattern before casting: a failing cast is far slower
# than a regular expression, and most bad values are not numbers at all.
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TRUE_WORDS = ("true", "y")
FALSE_WORDS = ("false", "n")


def clean_line(line: Column) -> Column:
    """The line without a carriage return at its end."""
    return F.regexp_replace(line, "\r$", "")


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def split_fields(line: Column, count: int) -> Column:
    """The line's fields as text: a struct of ``f0, f1, ...`` and ``malformed``.

    ``malformed`` is null when the line has ``count`` fields. An empty unquoted
    field is null; a quoted empty field is the empty string.
    """
    names = ", ".join(f"f{i} string" for i in range(count))
    return F.from_csv(line, f"{names}, malformed string", FIELD_OPTIONS)


def field_texts(fields: str, count: int) -> Column:
    """The fields of a struct made by :func:`split_fields` as an array."""
    return F.array(*[F.col(fields)[f"f{i}"] for i in range(count)])


def typed_value(text: Column, data_type: DataType) -> Column:
    """``text`` converted to ``data_type``; null when empty or when it does not fit."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (LongType, IntegerType)):
        return F.when(text.rlike(INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(text.rlike(DECIMAL), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(data_type, BooleanType):
        word = F.lower(text)
        return (F.when(word.isin(*TRUE_WORDS), F.lit(True))
                .when(word.isin(*FALSE_WORDS), F.lit(False)))
    raise TypeError(f"no CSV conversion for {data_type}")
