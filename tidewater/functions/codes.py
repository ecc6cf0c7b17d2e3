"""Code lookups: turning source codes into readable labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import ColumnLike, col, fold, is_blank

# CRM marital status codes and their labels.
MARITAL_CODES = {"M": "Married", "S": "Single"}
# CRM and ERP gender codes and their labels.
GENDER_CODES = {"M": "Male", "F": "Female"}
# CRM product line codes and their labels.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country spellings merged into one standard name (compared trimmed, ignoring case).
COUNTRY_SYNONYMS = {"Germany": ("DE",), "United States": ("US", "USA")}

MISSING = "n/a"


def _chain(key: Column, mapping: Mapping[str, str], otherwise: Column) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code.upper(), F.lit(label)) if expr is None
                else expr.when(key == code.upper(), F.lit(label)))
    return otherwise if expr is None else expr.otherwise(otherwise)


def decode_codes(c: ColumnLike, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Closed lookup on the folded code (trailing spaces and case ignored). Anything else,
    including NULL or a code with a leading space, gives ``default``."""
    return _chain(fold(c), mapping, F.lit(default))


def decode_normalized(c: ColumnLike, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Closed lookup after trimming both sides and ignoring case."""
    return _chain(F.upper(F.trim(col(c))), mapping, F.lit(default))


def expand_codes(c: ColumnLike, mapping: Mapping[str, str], missing: str = MISSING) -> Column:
    """Open lookup: blank or NULL gives ``missing``; known folded codes give their label; any other
    value passes through exactly as given (untrimmed)."""
    c = col(c)
    return F.when(is_blank(c), F.lit(missing)).otherwise(_chain(fold(c), mapping, c))


def merge_synonyms(c: ColumnLike, groups: Mapping[str, Sequence[str]], missing: str = MISSING) -> Column:
    """Many-to-one lookup on the trimmed, upper-cased value; unknown values pass through trimmed."""
    c = col(c)
    t = F.trim(c)
    expr = F.when(t.isNull() | (t == ""), F.lit(missing))
    for label, spellings in groups.items():
        expr = expr.when(F.upper(t).isin([s.upper() for s in spellings]), F.lit(label))
    return expr.otherwise(t)


def prefer_source(*cols: ColumnLike, default: str = MISSING, missing: Sequence[str] = ()) -> Column:
    """First value that is neither NULL nor one of ``missing``; ``default`` when none is."""
    picked = []
    for c in cols:
        c = col(c)
        for m in missing:
            c = F.nullif(c, F.lit(m))
        picked.append(c)
    return F.coalesce(*picked, F.lit(default))
