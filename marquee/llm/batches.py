"""Helpers for functions that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def texts(column: pa.Array) -> list[str]:
    """The column's strings; a null counts as the empty text."""
    return [t or "" for t in column.to_pylist()]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes one after another, and the n + 1 offsets of its texts; a null is empty."""
    flat = column.fill_null("").cast(pa.large_string())
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.combine_chunks()
    _, offsets, data = flat.buffers()
    ends = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs ``(first, last)`` of neighbouring texts that hold about ``size`` bytes; a longer text is a run alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def table(schema: str, *columns: object) -> pa.RecordBatch:
    """A batch of a Spark schema text such as ``"doc_id long, n int"`` from one sequence or array per column."""
    kinds = [TYPES[c.split()[1]] for c in schema.split(", ")]
    arrays = [pa.array(c, k) if not isinstance(c, pa.Array) else c.cast(k) for c, k in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=names(schema))


def rows(schema: str, found: list[tuple]) -> pa.RecordBatch:
    """A batch from one tuple per row."""
    return table(schema, *(zip(*found) if found else [[]] * len(names(schema))))
