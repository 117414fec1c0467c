"""CSV snapshot files: typed reads, inferred reads and writes.

Writes use a header line, RFC 4180 quoting (a quote inside a value is
doubled) and keep leading and trailing spaces, so a snapshot read back with
the declared schema equals what was written: nulls stay null, empty strings
stay empty, and postal codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from shelfline import schemas
from shelfline.functions.csv_fields import FALSE_WORDS, TRUE_WORDS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Stands for a quoted empty field while reading, which would else come back as null.
EMPTY = "\u0001"


def write_csv_snapshot(df: DataFrame, path: str, single_file: bool = False,
                       compression: str = "none") -> None:
    """Write ``df`` as a header CSV snapshot at ``path``, replacing what was there.

    The snapshot is a folder of part files written in parallel; ``single_file``
    coalesces to one writer, for small tables only. Spark's readers take
    ``compression`` (such as ``gzip``) from the part files' names.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression=compression)


def read_typed_csv(spark: SparkSession, path: str, table: str,
                   mode: str = "FAILFAST") -> DataFrame:
    """Read a snapshot (file or folder) by position into the table's declared types.

    Booleans are read as text and accept true/false and Y/N in any case; any
    other value fails the read in FAILFAST mode.
    """
    declared = schemas.table_schema(table)
    as_read = StructType([StructField(f.name, StringType() if isinstance(f.dataType, BooleanType)
                                      else f.dataType) for f in declared.fields])
    # Text may hold line breaks; tables without any text stay splittable.
    text = any(isinstance(f.dataType, StringType) for f in declared.fields)
    df = (spark.read.schema(as_read).options(**CSV_OPTIONS).option("mode", mode)
          .option("multiLine", text).option("emptyValue", EMPTY).csv(path))
    cols = []
    for f in declared.fields:
        if isinstance(f.dataType, BooleanType):
            word = F.lower(F.trim(F.col(f.name)))
            value = (F.when(word.isin(*TRUE_WORDS), F.lit(True))
                     .when(word.isin(*FALSE_WORDS), F.lit(False))
                     .when(F.col(f.name).isNotNull(),
                           F.raise_error(F.concat(F.lit(f"bad boolean in {f.name}: "),
                                                  F.col(f.name))).cast("boolean")))
            cols.append(value.alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_inferred_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a snapshot with header names and types inferred from the values."""
    return (spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
            .option("inferSchema", "true").csv(path))
