"""Near duplicates by bottom-k sketches of word shingles.

One hash function orders the shingles of a document; its smallest values are the
sketch. Inverted lists of retained values bring documents together: an entry is a
run of three neighbouring values, because two alike sets share such runs while two
texts with a common passage hardly do. A list links its members to its first one,
and the linked groups hold all pairs worth a look. Within a group the sketches'
union estimates the similarity, and full sets confirm what passes. Groups are
dealt out in blocks, so a large group of copies is spread over many tasks.

Documents with equal sets count as one throughout. Two documents at similarity
0.75 miss each other's lists with a chance of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import rows, slices, table, utf8
from marquee.llm.hashing import Rolling, mix
from marquee.operators.graph import component_labels, star_edges
from marquee.session import run_folder

WORDS = 5
#: Sets are alike if 100 * intersection >= SIMILAR * union.
SIMILAR = 75
SKETCH = 48
#: Shared values, as a share of the sketch, below which no pair is similar: more than five standard errors off.
LEAST_SHARED = 0.42
#: Documents and shingles that a block of a group holds on average.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 400_000

SETS = "doc_id long, n_shingles long, set_a long, set_b long, entries array<long>"
MEMBERS = "doc_id long, grp long, blocks int, block int, shingles binary"
LINKS = "src long, dst long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_PLACES = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _sequence(parts: list[np.ndarray]) -> np.ndarray:
    """Hash neighbouring hashes, given place by place, in their order."""
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part, factor in zip(parts, _PLACES):
        total = total + part * factor
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    data = _LOWER[data]
    wordy = ~_BREAK[data]
    first = wordy.copy()
    first[1:] &= ~wordy[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = wordy[inner]  # a text's first word doesn't continue the previous text
    starts = np.flatnonzero(first)
    stop = np.flatnonzero(~wordy)
    ends = np.append(stop, len(data))[np.searchsorted(stop, starts)]
    bounds = np.searchsorted(starts, offsets)
    owner_end = np.repeat(offsets[1:], np.diff(bounds))
    words = Rolling(data).spans(starts, np.minimum(ends, owner_end))
    many = _sequence([words[k:len(words) - WORDS + 1 + k] for k in range(WORDS)]) if len(words) >= WORDS else words[:0]
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= WORDS:
            out.append(np.unique(many[a:b - WORDS + 1]))
        elif b > a:
            out.append(_sequence([words[k:k + 1] for k in range(a, b)]))
        else:
            out.append(words[:0])
    return out


def list_entries(shingles: np.ndarray) -> np.ndarray:
    """The inverted lists that a set belongs to: runs of three retained values; small sets also by single values."""
    kept = shingles[:SKETCH]
    runs = _sequence([kept[:-2], kept[1:-1], kept[2:]]) if len(kept) > 2 else kept[:0]
    return np.concatenate([runs, kept]) if len(shingles) < 12 else runs


def _sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets, 1 << 20):
                found = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                signed = lambda x: int(x.sum().astype(np.int64)) if len(x) else 0
                yield table(SETS, batch.column(0).slice(a, b - a), [len(s) for s in found], [signed(s) for s in found],
                            [signed(mix(s + np.uint64(1))) for s in found], [list_entries(s).view(np.int64) for s in found])

    return docs.select("doc_id", "text").mapInArrow(run, SETS)


def links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], across: bool) -> list[tuple[int, int]]:
    """Pairs of similar sets, as few as connect what all of them connect.

    ``across``: only pairs of different sides. The sketches' shared values bound the
    estimate from their union; pairs that pass are confirmed on the full sets.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    small = np.minimum(sizes, SKETCH)
    group, found = np.arange(n), []

    def lists(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        value = np.unique(np.concatenate(parts), return_inverse=True)[1]
        lengths = np.array([len(p) for p in parts])
        owner = np.repeat(np.arange(n), lengths)[np.argsort(value, kind="stable")]
        return value, np.append(0, np.cumsum(lengths)), np.append(0, np.cumsum(np.bincount(value))), owner

    def shared(i: int, value: np.ndarray, at: np.ndarray, start: np.ndarray, owner: np.ndarray) -> np.ndarray:
        own = value[at[i]:at[i + 1]]
        lengths = start[own + 1] - start[own]
        reach = np.repeat(start[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(owner[reach], minlength=n)

    sketches, full = lists([s[:SKETCH] for s in sets]), None
    for i in range(n):
        other = group != group[i]
        other[:i] = False
        if across:
            other &= sides != sides[i]
        if not other.any():
            continue
        other &= shared(i, *sketches) >= LEAST_SHARED * np.maximum(small, small[i])
        other &= 100 * np.minimum(sizes, sizes[i]) >= SIMILAR * np.maximum(sizes, sizes[i])
        if not other.any():
            continue
        full = full or lists(sets)
        both = shared(i, *full)
        for j in np.flatnonzero(other & (100 * both >= SIMILAR * (sizes + sizes[i] - both))):
            if group[j] != group[i]:
                found.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return found


def _members(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The full sets of grouped documents with their group's blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(4))
            for a, b in slices(offsets, 1 << 20):
                found = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield table(MEMBERS, *(c.slice(a, b - a) for c in batch.columns[:4]), [s.tobytes() for s in found])

    return (groups.join(docs.select("doc_id", "text"), "doc_id")
            .select("doc_id", "grp", "blocks", "block", "text").mapInArrow(run, MEMBERS))


def _linked(members: DataFrame) -> DataFrame:
    """Compare every two blocks of each group, and each block with itself."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (members.select("doc_id", "grp", "block", "shingles", other)
             .select("grp", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "doc_id", "block", "shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            for *at, doc, block, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if at != key:
                    yield compared(held, key)
                    held, key = [], at
                held.append((doc, block, np.frombuffer(shingles, np.uint64)))
        yield compared(held, key)

    def compared(held: list[tuple], key: list[int] | None) -> pa.RecordBatch:
        if len(held) < 2:
            return rows(LINKS, [])
        ids, sides, sets = zip(*held)
        return rows(LINKS, links(np.array(ids), np.array(sides), list(sets), key[1] != key[2]))

    return (dealt.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high").mapInArrow(run, LINKS))


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def _thinned(edges: DataFrame) -> DataFrame:
    """Fewer links that connect the same documents: all that a document is linked to meets at the smallest of them.

    A document has at most one link for each list that it is in, which bounds the windows.
    """
    least = F.min("dst").over(Window.partitionBy("src")).alias("least")
    pair = F.explode(F.array(F.struct(F.col("src").alias("src"), F.col("least").alias("dst")),
                             F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))).alias("pair")
    return edges.select("src", "dst", least).select(pair).select("pair.*").where("src <> dst").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every document.

    ``component_id`` is the smallest id reachable over links of similar documents,
    ``kept`` marks the document that has it. Null, empty and blank texts have no
    shingles and are linked with nothing. A repeated row is linked with its twin. A
    row without an id is linked with nothing and kept.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    _sets(docs).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    same = ["set_a", "set_b", "n_shingles"]
    (sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
     .agg(F.min("doc_id").alias("first"), F.first("entries").alias("entries")).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    lists = classes.select("first", F.explode("entries").alias("entry"))
    near = _thinned(star_edges(lists, "entry", "first").distinct()).checkpoint()
    labels, _ = component_labels(_ends(near), near)
    grouped = labels.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node")
    sizes = grouped.groupBy("label").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    groups = grouped.join(sizes, "label").select(
        F.col("node").alias("doc_id"), F.col("label").alias("grp"), "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    edges = _linked(_members(docs, groups)).checkpoint()
    found, _ = component_labels(_ends(edges), edges)
    homes = (classes.drop("entries").join(found.withColumnRenamed("node", "first"), "first", "left")
             .select(*same, F.coalesce("label", "first").alias("home")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("home", "doc_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return (sets.drop("entries").join(homes, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; rows without an id stay."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(*docs.columns))
