"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import scratch_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Text without other upper-case letters takes the faster built-in ``lower``."""
    plain = (F.octet_length(text) == F.char_length(text)) | ~text.rlike(r"[^\x00-\x7F\u00DF-\u00FF]")
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def once(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column`` computed once for each row.

    Without this step the optimizer may copy a costly expression to every place that uses it, also into
    lambdas, where it would run again for each element.
    """
    return rows.select(*[c for c in rows.columns if c != column], F.explode(F.array(column)).alias(column))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read again: computed once, safe from lost executors."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
