"""Column builders shared by the jobs; all are built-in Spark expressions (no Python UDFs)."""

from tidewater.functions.codes import (COUNTRY_SYNONYMS, GENDER_CODES, MARITAL_CODES, MISSING, PRODUCT_LINE_CODES,
                                       decode_codes, decode_normalized, expand_codes, merge_synonyms, prefer_source)
from tidewater.functions.dates import int_date, month_start, null_after, real_ymd_date, utc_date, whole_years_between
from tidewater.functions.measures import derive_price, fill_default, reconcile_amount
from tidewater.functions.text import (canonical_identifier, fold, is_blank, rest_from, split_category_key,
                                      strip_char, strip_prefix, trim_spaces)

__all__ = [
    "COUNTRY_SYNONYMS", "GENDER_CODES", "MARITAL_CODES", "MISSING", "PRODUCT_LINE_CODES",
    "decode_codes", "decode_normalized", "expand_codes", "merge_synonyms", "prefer_source",
    "int_date", "month_start", "null_after", "real_ymd_date", "utc_date", "whole_years_between",
    "derive_price", "fill_default", "reconcile_amount",
    "canonical_identifier", "fold", "is_blank", "rest_from", "split_category_key", "strip_char", "strip_prefix",
    "trim_spaces",
]
