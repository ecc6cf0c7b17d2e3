"""Text Column builders.

Codes, keys and join columns compare *folded*: trailing spaces removed and case ignored, which is
how the source systems treat them. Outputs keep the original text. Every builder is a plain
Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnLike) -> Column:
    """Comparison form of a code or key: trailing spaces dropped, upper case. NULL stays NULL."""
    return F.upper(F.rtrim(col(c)))


def trim_spaces(c: ColumnLike) -> Column:
    """Strip leading and trailing spaces only; tabs and other whitespace stay."""
    return F.trim(col(c))


def is_blank(c: ColumnLike) -> Column:
    """True for NULL, empty or all-space text."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def rest_from(c: ColumnLike, position: int) -> Column:
    """Characters from ``position`` (1-based) to the end; empty when the text is shorter."""
    c = col(c)
    return c.substr(F.lit(position), F.greatest(F.length(c), F.lit(1)))


def split_category_key(c: ColumnLike, width: int = 5) -> tuple[Column, Column]:
    """Split a composite product key into (category id, product number).

    The first ``width`` characters with each hyphen turned into an underscore are the category id;
    the product number is everything from character ``width + 2`` on, unchanged.
    """
    c = col(c)
    head = F.translate(F.substring(c, 1, width), "-", "_")
    return head, rest_from(c, width + 2)


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Remove one leading ``prefix`` (compared ignoring case); other values pass unchanged."""
    c = col(c)
    return F.when(F.upper(c).startswith(prefix.upper()), rest_from(c, len(prefix) + 1)).otherwise(c)


def strip_char(c: ColumnLike, char: str = "-") -> Column:
    """Remove every occurrence of ``char``."""
    return F.replace(col(c), F.lit(char), F.lit(""))


def canonical_identifier(c: ColumnLike, prefix: str = "NAS") -> Column:
    """Identifier form used to link CRM and ERP records: upper case, spaces and hyphens removed,
    then one leading ``prefix`` removed."""
    cleaned = F.translate(F.upper(col(c)), " -", "")
    return F.when(cleaned.startswith(prefix), rest_from(cleaned, len(prefix) + 1)).otherwise(cleaned)
