"""An inventory of the fields that a listing API delivers."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean",
              type(None): "null"}


def inner_values(value: object, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and JSON type of every value inside ``value``, at any depth; ``value`` itself is left out.

    Keys are joined by a point, and the elements of a list share the path ``list[]``.
    """
    waiting = [(path, value)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            inside = [(path + "[]", v) for v in value]
        else:
            continue
        yield from ((p, JSON_TYPES[type(v)]) for p, v in inside)
        waiting += inside


def field_inventory(events: DataFrame) -> DataFrame:
    """How often each path and JSON type occurs in the variant column ``event``, and in how many events.

    Fields need no declaration, so new ones appear by themselves. Each batch of events is
    counted where it is read; only its distinct paths are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, holders = Counter(), Counter()
            for text in batch.column(0).to_pylist():
                found = Counter(inner_values(json.loads(text)))
                values.update(found)
                holders.update(found.keys())
            paths, types = zip(*values) if values else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(values.values(), pa.int64()),
                 pa.array([holders[k] for k in values], pa.int64())], names=["path", "json_type", "n_values", "n_events"])

    counted = events.select(F.to_json("event").alias("event")).mapInArrow(
        count, "path string, json_type string, n_values long, n_events long")
    return counted.groupBy("path", "json_type").agg(F.sum("n_values").alias("n_values"), F.sum("n_events").alias("n_events"))
