"""Access to semi-structured JSON values held in ``VARIANT`` columns.

Paths are JSONPath-like strings such as ``$.venue_details.location.latitude``.
``get`` casts strictly: a value that does not convert raises, as loading rules
require. ``try_get`` returns null instead and is used where the source may hold
anything (raw API bodies).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def get(v, path: str, type_: str) -> Column:
    """The value at ``path`` cast strictly to ``type_``; a value that does not convert raises.

    A number with a fraction does not convert to an integer; Spark alone would cut it.
    """
    value = F.variant_get(_col(v), path, type_)
    if type_ != "bigint":
        return value
    number = F.variant_get(_col(v), path, "double")
    return F.when(number != F.floor(number), F.raise_error(F.concat(F.lit(f"not a whole number at {path}: "), number))
                  ).otherwise(value)


def try_get(v, path: str, type_: str) -> Column:
    """The value at ``path`` cast to ``type_``, or null when it does not convert."""
    return F.try_variant_get(_col(v), path, type_)


def raw(v, path: str) -> Column:
    """The value at ``path`` as a variant; SQL null when the key is missing."""
    return F.variant_get(_col(v), path, "variant")


def is_nonempty_object(v, path: str) -> Column:
    """True when ``path`` holds an object with at least one key.

    A missing key, JSON null, ``{}`` or a non-object value all give false.
    """
    return F.coalesce(F.size(F.try_variant_get(_col(v), path, "map<string,variant>")) > 0, F.lit(False))


def array_at(v, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when missing or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def map_at(v, path: str) -> Column:
    """The object at ``path`` as ``map<string, variant>``; null when missing or not an object."""
    return F.try_variant_get(_col(v), path, "map<string,variant>")
