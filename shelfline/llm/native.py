"""Text measures as column expressions, evaluated by Spark without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``use``, which may refer to it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)
