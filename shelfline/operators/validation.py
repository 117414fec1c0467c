"""Validating and typing landed CSV lines against the declared schemas.

Input is a table of lines (``file_url``, ``line_no``, ``line``; line 1 is the
header). Every line is split and converted with built-in expressions, so the
work is spread over all tasks and no line passes through Python.

Reasons a line is bad, in the order they are checked:

* ``header``      -- line 1 differs from the table's column names (case and a
  leading byte-order mark ignored);
* ``blank``       -- empty or only spaces;
* ``field_count`` -- not as many fields as the table has columns;
* ``bad_value``   -- a field that does not parse to its type, or an empty
  ``cal_dt`` in the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.functions.csv_fields import (clean_line, field_texts, is_blank, split_fields,
                                            typed_value)

FILE_TABLE_PATTERN = r"/([a-z_]+)_[0-9]{8}\.csv$"


def table_of_file(url: Column | str) -> Column:
    """The table a snapshot file holds: the name before ``_yyyyMMdd.csv``."""
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, FILE_TABLE_PATTERN, 1)


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Data lines parsed into the table's typed columns, with a ``reason`` when bad.

    Keeps ``file_url``, ``line_no`` and the raw ``line``; ``reason`` is null
    for a good line.
    """
    fields = schemas.table_schema(table).fields
    line = clean_line(F.col("line"))
    # Split once per line; the per-field work below only indexes into the
    # resulting array, keeping generated code small.
    split = lines.select("file_url", "line_no", "line",
                         split_fields(line, len(fields)).alias("_fields"),
                         is_blank(line).alias("_blank"))
    texts = split.select("file_url", "line_no", "line", "_blank",
                         F.col("_fields.malformed").isNull().alias("_whole"),
                         field_texts("_fields", len(fields)).alias("_texts"))
    typed = texts.select(
        "*", *[typed_value(F.try_element_at("_texts", F.lit(i + 1)), f.dataType).alias(f.name)
               for i, f in enumerate(fields)])
    bad_value = F.lit(False)
    for i, f in enumerate(fields):
        given = F.try_element_at("_texts", F.lit(i + 1)).isNotNull()
        bad_value = bad_value | (given & F.col(f.name).isNull())
    for name in schemas.NOT_NULL.get(table, ()):
        bad_value = bad_value | F.col(name).isNull()
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(~F.col("_whole"), F.lit("field_count"))
              .when(bad_value, F.lit("bad_value")))
    return typed.select("file_url", "line_no", "line", *[f.name for f in fields],
                        _settled(reason).alias("reason"))


def _settled(reason: Column) -> Column:
    """The reason behind a generator, so that filters on it run after the parse, not in it."""
    return F.explode_outer(F.array(reason))


def check_file_lines(lines: DataFrame, table: str) -> DataFrame:
    """The lines of a table's files, parsed, with line 1 checked as the header.

    ``reason`` is null for good lines; good headers are left out.
    """
    # The plain text test reaches the scan, where it skips groups of other tables' lines.
    own = lines.where(F.col("file_url").contains(f"/{table}_")
                      & (table_of_file("file_url") == table))
    header = F.lower(F.regexp_replace(clean_line(F.col("line")), "^\ufeff", ""))
    expected = ",".join(schemas.column_names(table))
    reason = F.when(F.col("line_no") == 1, F.when(header != expected, F.lit("header"))) \
        .otherwise(F.col("reason"))
    return (parse_lines(own, table).withColumn("reason", reason)
            .where((F.col("line_no") > 1) | F.col("reason").isNotNull()))


def string_length_violations(df: DataFrame, table: str) -> Column:
    """True for a row holding a string longer than its declared length (in characters)."""
    over = F.lit(False)
    for name, limit in schemas.STRING_LENGTHS.get(table, {}).items():
        over = over | (F.char_length(F.col(name)) > limit)
    return over


class LoadError(ValueError):
    """A file did not fit its declared schema; nothing was loaded."""


def typed_rows(lines: DataFrame, file_url: str, table: str) -> DataFrame:
    """The data lines of one file typed by position, failing on any bad line.

    Line 1 is skipped whatever its text, and blank lines are skipped.
    """
    own = lines.where((F.col("file_url") == file_url) & (F.col("line_no") > 1))
    parsed = parse_lines(own, table).where((F.col("reason") != "blank") | F.col("reason").isNull())
    problem = parsed.where(F.col("reason").isNotNull()).select("line_no", "reason").first()
    if problem is not None:
        raise LoadError(f"{file_url} line {problem['line_no']}: {problem['reason']}")
    return parsed.select(*schemas.column_names(table))
