"""Text normalisation used to compare names that differ only in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c) -> Column:
    """Lower-case, collapse runs of white space into one space, and trim."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def normalize_code(c) -> Column:
    """Trim and upper-case a short code such as a currency."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def normalize_segment(c) -> Column:
    """Trim and lower-case a classification label."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
