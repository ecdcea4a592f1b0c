"""Quality rules on how far text compresses.

Prose of a given length compresses to a narrow band of its size. Text below the
band repeats itself; text above it is noise. Short texts compress less than long
ones, so the limits depend on length. The whole text is judged, and each chunk of
a fixed size, which finds long texts that are bad in parts only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from marquee.llm.batches import rows, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")

#: UTF-8 length, and the lowest and highest zstandard ratio of prose that long; between
#: the lengths the limits run straight over the logarithm of the length. The compressor works
#: harder on texts over 256 KiB, and from about 1 MB on prose of any length compresses alike.
BANDS = ((100, 0.490, 1.70), (200, 0.500, 1.10), (400, 0.508, 0.90), (600, 0.508, 0.80), (860, 0.487, 0.75),
         (1200, 0.475, 0.70), (1700, 0.462, 0.65), (2400, 0.451, 0.65), (3400, 0.442, 0.60), (4900, 0.431, 0.60),
         (6900, 0.422, 0.60), (9700, 0.414, 0.60), (13_800, 0.407, 0.60), (27_600, 0.396, 0.60), (55_000, 0.386, 0.60),
         (80_000, 0.381, 0.60), (110_000, 0.376, 0.60), (262_144, 0.374, 0.60), (262_145, 0.358, 0.60), (440_000, 0.355, 0.60),
         (880_000, 0.352, 0.60))
CHUNK = 2048
#: The band of a whole chunk, and the largest share of chunks outside it.
CHUNK_BAND = (0.455, 0.70)
CHUNK_SHARE = 0.5
LEVEL = 3

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, bad_chunks long, n_chunks long")


def limits(n_bytes: int) -> tuple[float, float]:
    """Lowest and highest ratio that a text of this length may have."""
    at = np.log2([b[0] for b in BANDS])
    x = np.log2(max(n_bytes, 1))
    return float(np.interp(x, at, [b[1] for b in BANDS])), float(np.interp(x, at, [b[2] for b in BANDS]))


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    if len(words) < 4:
        return 0
    code: dict[str, int] = {}
    ids = np.fromiter((code.setdefault(w, len(code)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(code) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(code) + ids[2:], return_inverse=True, return_counts=True)
    hit = np.zeros(len(words), bool)
    starts = np.flatnonzero(count[window] > 1)
    for k in range(3):
        hit[starts + k] = True
    return int(hit.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(lines) - len(set(lines))


def in_band(data: bytes, squeeze: zstandard.ZstdCompressor) -> tuple[bool, float, int, int]:
    """The verdict on a text's bytes, its ratio, the chunks outside the band and all full chunks."""
    if not data:
        return False, 0.0, 0, 0
    ratio = len(squeeze.compress(data)) / len(data)
    low, high = limits(len(data))
    full = len(data) // CHUNK
    bad = 0
    if full > 1:
        for k in range(full):
            part = len(squeeze.compress(data[k * CHUNK:(k + 1) * CHUNK])) / CHUNK
            bad += not CHUNK_BAND[0] <= part <= CHUNK_BAND[1]
    return low <= ratio <= high and bad <= CHUNK_SHARE * full, ratio, bad, full


def judge(text: str, squeeze: zstandard.ZstdCompressor) -> tuple:
    """The columns of ``SCHEMA`` after ``doc_id``."""
    words = WORD.findall(text)
    n = len(words)
    repeats = repeated_words(words)
    failed = n < 50 or 100 * repeats > 50 * n
    good, ratio, bad, full = in_band(text.encode(), squeeze)
    return (n, sum(map(len, words)), len(SYMBOL.findall(text)), repeated_lines(text), repeats,
            failed, good and not failed, ratio, bad, full)


def measure(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, columns as in ``SCHEMA``.

    A null or empty text has no words and is not kept. Rows are judged one by one, so repeated rows are judged alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            yield rows(SCHEMA, [(i, *judge(t, squeeze)) for i, t in zip(ids, texts(batch.column(1)))])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            yield batch.filter(pa.array([judge(t, squeeze)[6] for t in texts(batch.column(at))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
