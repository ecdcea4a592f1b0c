"""Business keys of the star schema.

A key is the lowercase hex SHA-1 of its parts joined by ``;``. Text parts are
lower-cased but never trimmed, integer parts are plain decimals, and a null part
without a default makes the whole key null. Dimensions and the fact build their
keys from these functions only, so the two sides always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = ";"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_key(*parts) -> Column:
    """SHA-1 of the parts joined by ';' (``concat`` keeps a null part null)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(_col(part).cast("string"))
    return F.sha1(F.concat(*pieces))


def currency_key(currency) -> Column:
    """Key of a currency text."""
    return business_key(F.lower(_col(currency)))


def event_type_key(event_type) -> Column:
    """Key of an event type text."""
    return business_key(F.lower(_col(event_type)))


def event_status_key(status) -> Column:
    """Key of a status code."""
    return business_key(F.lower(_col(status)))


def genre_key(genre, subgenre) -> Column:
    """Key of a (genre, subgenre) pair; null when either is null."""
    return business_key(F.lower(_col(genre)), F.lower(_col(subgenre)))


def performer_key(name, popularity, history) -> Column:
    """Null name, popularity and history default to '', 0 and 0, so the key is never null."""
    return business_key(
        F.lower(F.coalesce(_col(name), F.lit(""))),
        F.coalesce(_col(popularity), F.lit(0)),
        F.coalesce(_col(history), F.lit(0)),
    )


def venue_key(name, capacity, schedule) -> Column:
    """Location is not part of the key; a null capacity counts as 0."""
    return business_key(
        F.lower(_col(name)),
        F.coalesce(_col(capacity), F.lit(0)),
        _col(schedule),
    )
