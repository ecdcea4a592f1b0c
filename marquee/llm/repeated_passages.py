"""Remove passages that occur more than once in a corpus, by prefix-free parsing.

Every substring of ``LENGTH`` bytes, here a window, has a trigger: its shorter
substring with the smallest rolling hash. Neighbouring windows mostly share their
trigger; together they make a phrase, which overlaps the next one so far that each
window lies within one phrase. Equal windows have equal triggers. So

* a phrase whose trigger occurs once has no repeated window,
* a trigger that always stands in the same phrase makes its windows repeat as a whole,
* only where a trigger stands in different phrases are windows compared: the
  distinct phrases form a dictionary, whose suffixes are sorted by their first
  ``LENGTH`` bytes, and equal neighbours in that order are repeated windows.

The parse, the phrases of each document, carries the outcome back to the
documents. What is shuffled is a few numbers per phrase and, twice, the compressed
texts; no group of copies ever meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import rows, slices, table, utf8
from marquee.llm.hashing import Rolling, mix, sliding_min
from marquee.session import run_folder

LENGTH = 200
TRIGGER = 48
#: Bytes that are parsed at a time; the arrays of a small block stay in the processor's cache.
BLOCK = 1 << 15
#: Blocks whose phrases make one batch.
BLOCKS = 64
#: Triggers with more distinct phrases have their windows compared by fingerprint, across tasks.
COMMON = 20_000
#: Windows whose order is found at a time.
ORDERED = 100_000
#: Phrases that are sorted at a time, besides those of one trigger.
SORTED = 2000

PARSE = "key long, spot long, trigger long, phrase long"
PHRASES = "trigger long, phrase long, n long, body binary"
REPEATS = "trigger long, phrase long, first int, last int"
CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def parse(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH,
          width: int = TRIGGER) -> tuple[np.ndarray, ...]:
    """The phrases of neighbouring texts: text number, first window within it, windows, trigger and phrase hash.

    A long text is parsed block by block. A phrase that a block's end cuts is
    compared like any other, so where the cuts fall doesn't change the outcome.
    """
    found = []
    owner, ends = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), offsets[1:]
    for low in range(0, max(len(data) - length + 1, 0), BLOCK):
        part = data[low:low + BLOCK + length - 1]
        rolling = Rolling(part)
        hashes = mix(rolling.windows(width))
        place = np.arange(len(hashes), dtype=np.uint64)
        best = sliding_min((hashes & np.uint64(0xFFFFFFFFFF000000)) | place, length - width + 1)
        trigger = (best & np.uint64(0xFFFFFF)).astype(np.int64)
        text = owner[low:low + len(trigger)]
        inside = ends[text] >= np.arange(low + length, low + length + len(trigger))
        new = np.ones(len(trigger), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(trigger))
        first, last = first[inside[first]], last[inside[first]]
        found.append((text[first], first + low - offsets[text[first]], last - first,
                      hashes[trigger[first]].view(np.int64), rolling.spans(first, last + length - 1).view(np.int64)))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    return tuple(map(np.concatenate, zip(*found)))


def repeated_windows(phrases: list[bytes], counts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which windows of a dictionary's phrases occur twice or more, one phrase's windows after another.

    Sorts the suffixes by their first ``length`` bytes; each weighs as much as its
    phrase occurs. Many suffixes are sorted in parts that depend on their first bytes.
    """
    data = np.frombuffer(b"".join(phrases), np.uint8)
    sizes = np.array([len(p) for p in phrases])
    windows = sizes - length + 1
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(phrases)), windows)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + begin[owner]
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)
    parts = -(-len(start) // ORDERED)
    part = mix(Rolling(data).windows(8))[start] % np.uint64(parts)
    out = np.zeros(len(start), bool)
    for p in range(parts):
        own = np.flatnonzero(part == p)
        some = suffixes[start[own]].view(f"S{length}").ravel()
        order = np.argsort(some)
        some = some[order]
        group = np.cumsum(np.append(True, some[1:] != some[:-1])[:len(some)]) - 1
        out[own[order]] = np.bincount(group, counts[owner[own[order]]])[group] > 1
    return out


def runs(hit: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marked windows within each phrase: phrase number, first and last window of the run."""
    owner = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    edge = np.ones(len(owner), bool)
    edge[1:] = (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(owner)) - 1
    keep = hit[first]
    return owner[first[keep]], at[first[keep]], at[last[keep]]


def _packed(docs: DataFrame) -> DataFrame:
    """``(doc_id, key, packed)``: the texts compressed for the way; the key tells rows apart by id and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            yield table("doc_id long, key long, packed binary", batch.column(0), batch.column(1),
                        [squeeze.compress(data[a:b]) for a, b in zip(offsets, offsets[1:])])

    return _keyed(docs).mapInArrow(run, "doc_id long, key long, packed binary")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("doc_id", "text", F.octet_length("text")).alias("key"), "text")


def _parsed(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            blocks = slices(offsets, BLOCK)
            while some := list(islice(blocks, BLOCKS)):
                found = []
                for a, b in some:
                    text, first, windows, *hashes = parse(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    found.append((keys[a:b][text], first << 8 | windows, *hashes))
                yield table(PARSE, *map(np.concatenate, zip(*found)))

    return _keyed(docs).select("key", "text").mapInArrow(run, PARSE)


def _bodies(wanted: DataFrame, packed: DataFrame) -> DataFrame:
    """Fetch the bytes of dictionary phrases, each from one document that has it."""
    by_text = (wanted.groupBy(F.col("place.key").alias("key"))
               .agg(F.collect_list(F.struct("trigger", "phrase", "n", "place.spot")).alias("phrases")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, phrases in zip(batch.column(0), batch.column(1)):
                text, found = zstandard.decompress(data.as_py()), phrases.as_py()
                yield rows(PHRASES, [(p["trigger"], p["phrase"], p["n"],
                                      text[p["spot"] >> 8:(p["spot"] >> 8) + (p["spot"] & 255) + LENGTH - 1])
                                     for p in found])

    one = packed.select("key", "packed")
    return by_text.join(one, "key").select("packed", "phrases").mapInArrow(run, PHRASES).dropDuplicates(["trigger", "phrase"])


def _sorted_repeats(phrases: DataFrame) -> DataFrame:
    """Repeated windows of phrases with an uncommon trigger; a task sorts some triggers' phrases at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), SORTED):
                whole = pa.Table.from_batches([*held, batch.slice(at, SORTED)])
                trigger = whole.column("trigger").to_numpy()
                full = int(np.searchsorted(trigger, trigger[-1]))  # the last trigger may have more phrases
                yield from compared(whole.slice(0, full))
                held = whole.slice(full).to_batches()
        if held:
            yield from compared(pa.Table.from_batches(held))

    def compared(whole: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(whole):
            return
        bodies = whole.column("body").to_pylist()
        windows = np.array([len(b) for b in bodies]) - LENGTH + 1
        owner, first, last = runs(repeated_windows(bodies, whole.column("n").to_numpy()), windows)
        yield table(REPEATS, whole.column("trigger").to_numpy()[owner], whole.column("phrase").to_numpy()[owner],
                    first, last)

    return (phrases.repartition("trigger").sortWithinPartitions("trigger")
            .mapInArrow(run, REPEATS))


def _counted_repeats(phrases: DataFrame) -> DataFrame:
    """Repeated windows of phrases with a common trigger, which may be too many for one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, p, n, body in zip(*(c.to_pylist() for c in batch.columns)):
                w = mix(Rolling(np.frombuffer(body, np.uint8)).windows(LENGTH)).view(np.int64)
                k = len(w)
                yield table(windows, np.full(k, t), np.full(k, p), np.full(k, n), np.arange(k), w)

    windows = "trigger long, phrase long, n long, at int, window long"
    each = phrases.mapInArrow(run, windows)
    twice = each.groupBy("trigger", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    return (each.join(twice, ["trigger", "window"])
            .select("trigger", "phrase", F.col("at").alias("first"), F.col("at").alias("last")))


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """``(key, spans)``: runs of repeated windows, sorted by start, of the texts that have any.

    A run is one number, like a phrase's ``spot``: its first window times 256, plus its windows.
    """
    spark = docs.sparkSession
    _parsed(docs).write.parquet(f"{folder}/parse")
    parsed = spark.read.parquet(f"{folder}/parse")
    repeated = (parsed.groupBy("trigger").agg(F.count(F.lit(1)).alias("n"), F.min("phrase").alias("a"), F.max("phrase").alias("b"))
                .where("n > 1").select("trigger", (F.col("a") != F.col("b")).alias("mixed")))
    # phrases that repeat as a whole need no comparing, so only their places are kept
    (parsed.join(repeated, "trigger")
     .select("key", "spot", F.when(F.col("mixed"), F.col("trigger")).alias("trigger"),
             F.when(F.col("mixed"), F.col("phrase")).alias("phrase"))
     .write.parquet(f"{folder}/repeated"))
    found = spark.read.parquet(f"{folder}/repeated")
    mixed = found.where("trigger is not null")
    wanted = (mixed.groupBy("trigger", "phrase")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "spot")).alias("place")))
    _bodies(wanted, _packed(docs)).write.parquet(f"{folder}/dictionary")
    phrases = spark.read.parquet(f"{folder}/dictionary")
    common = F.broadcast(phrases.groupBy("trigger").agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") > COMMON).select("trigger"))
    repeats = (_sorted_repeats(phrases.join(common, "trigger", "left_anti"))
               .unionByName(_counted_repeats(phrases.join(common, "trigger", "left_semi"))))
    first = F.shiftright("spot", 8) + F.col("first")
    partly = (mixed.join(repeats, ["trigger", "phrase"])
              .select("key", (F.shiftleft(first, 8) + F.col("last") - F.col("first") + F.lit(1)).alias("spot")))
    return (found.where("trigger is null").select("key", "spot").unionByName(partly).groupBy("key")
            .agg(F.sort_array(F.collect_list("spot")).alias("spans")))


def merged(spans: pa.ListArray) -> list[list[tuple[int, int]]]:
    """For each text, the fewest byte ranges that cover its runs of windows; a null has none."""
    sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    spot = spans.flatten().to_numpy(zero_copy_only=False)
    if not len(spot):
        return [[] for _ in sizes]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    a = spot >> 8
    b = a + (spot & 255) + LENGTH - 1
    apart = owner * (b.max() + 1)  # one text's ranges lie behind those of the text before
    reach = np.maximum.accumulate(b + apart)
    first = np.flatnonzero(np.append(True, (a + apart)[1:] > reach[:-1]))
    last = np.append(first[1:], len(a)) - 1
    ranges = list(zip(a[first].tolist(), (reach - apart)[last].tolist()))
    ends = np.searchsorted(owner[first], np.arange(len(sizes) + 1)).tolist()
    return [ranges[i:j] for i, j in pairwise(ends)]


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(e for s in spans for e in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text, as in ``CUT``: lengths in UTF-8 bytes, removed runs and the rest's SHA-256.

    Each byte goes that lies in a ``LENGTH``-byte string which starts anywhere else
    as well, in the same text or another; so all copies of a passage go. A null
    text is empty. A repeated row is a text of its own, so both lose all they share.
    """
    spans = repeated_spans(docs, run_folder(docs.sparkSession, "repeated-passages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, data, gone in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), merged(batch.column(2))):
                text = zstandard.decompress(data)
                out.append((i, len(text), sum(b - a for a, b in gone), len(gone),
                            hashlib.sha256(without(text, gone)).hexdigest()))
            yield rows(CUT, out)

    return _packed(docs).join(spans, "key", "left").select("doc_id", "packed", "spans").mapInArrow(run, CUT)


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges without the characters that they hold only in part."""
    def on(at: int, step: int) -> int:
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at += step
        return at

    return [(a, b) for a, b in ((on(a, 1), on(b, -1)) for a, b in spans) if a < b]


def cut_texts(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with repeated passages cut from ``text`` and ``n_chars`` counted anew.

    Characters stay whole: one that a passage holds only in part is kept.
    """
    spans = repeated_spans(docs, run_folder(docs.sparkSession, "repeated-passages"))
    at = docs.columns.index("text")
    lengths = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, gone in zip(batch.column(at).to_pylist(), merged(batch.column(batch.num_columns - 1))):
                data = text.encode() if gone else b""
                kept.append(without(data, whole_characters(data, gone)).decode() if gone else text)
            columns = batch.columns[:-1]
            columns[at] = pa.array(kept, columns[at].type)
            if lengths is not None:
                columns[lengths] = pa.array([None if t is None else len(t) for t in kept], columns[lengths].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    key = F.xxhash64("doc_id", "text", F.octet_length("text"))
    return (docs.withColumn("_key", key).join(spans.withColumnRenamed("key", "_key").withColumnRenamed("spans", "_spans"), "_key", "left")
            .drop("_key").mapInArrow(run, docs.schema))
