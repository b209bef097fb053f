"""Tokenizing post and query text into terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms as maximal runs of ASCII letters, digits and underscore (after lower-casing).
ASCII_TERM = "[a-z0-9_]+"
#: Terms as maximal runs of Unicode letters, Unicode digits and underscore.
UNICODE_TERM = r"[\p{L}\p{N}_]+"


def tokens(text: Column | str, pattern: str = ASCII_TERM) -> Column:
    """Array of non-empty terms of the lower-cased text, in order, repeats kept."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
