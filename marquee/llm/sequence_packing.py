"""Pack documents into token sequences of a fixed capacity.

How many pieces have which length is all that packing has to know, so the plan is
made from a histogram with one entry per length. It covers the histogram with
configurations, sets of lengths that share a sequence: a linear program solved by
multiplicative weights. Each round prices the lengths by how far their demand is
unmet and finds the best configurations by a knapsack table. The solution is
rounded down to whole sequences and best-fit packs what is left, still on counts. A piece finds its
sequence by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import rows, texts
from marquee.session import run_folder

CAPACITY = 2048
#: Rounds of pricing, configurations taken in each, and how much of the scarcest length's demand one may serve.
ROUNDS = 150
TAKEN = 64
STEP = 0.1

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

#: How byte-level BPE files split texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Plan = list[tuple[tuple[int, ...], int]]
_encodings: dict[str, tiktoken.Encoding] = {}
_plain: dict[str, tokenizers.Tokenizer] = {}


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE ``tokenizer.json`` whose ids follow its merges, in the faster of the public libraries."""
    if path not in _encodings:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Such files write printable bytes as themselves and the others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


def encode(path: str, text: str) -> np.ndarray:
    """The ids of a text."""
    try:
        return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern can't match white space over some 600,000 characters; the slower library can
        if path not in _plain:
            _plain[path] = tokenizers.Tokenizer.from_file(path)
            _plain[path].no_truncation()
        return np.array(_plain[path].encode(text, add_special_tokens=False).ids, np.uint32)


def cut_pieces(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, end)`` of a document's pieces: all are full but the first."""
    head = n % capacity or capacity
    return [(0, min(n, head)), *((a, a + capacity) for a in range(head, n, capacity))]


def pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and cut those over ``capacity``; columns as in ``PIECES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids = np.append(encode(path, text), end_id).astype("<u4")
                for k, (a, b) in enumerate(cut_pieces(len(ids), capacity)):
                    out.append((doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a]))
                    seen[b - a] += 1
            yield rows(PIECES, out)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _knapsack(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity, the highest total price of lengths that fit, and the length to take first."""
    best, pick = np.zeros(len(price)), np.zeros(len(price), np.int64)
    for c in range(1, len(price)):
        worth = price[1:c + 1] + best[c - 1::-1]
        k = int(worth.argmax())
        if worth[k] > best[c - 1]:
            best[c], pick[c] = worth[k], k + 1
        else:
            best[c] = best[c - 1]
    return best, pick


def _fill(room: int, pick: np.ndarray) -> list[int]:
    out = []
    while room > 0:
        if pick[room]:
            out.append(int(pick[room]))
            room -= out[-1]
        else:
            room -= 1
    return out


def fractional(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """A near-optimal fractional cover of the demand ``counts[length]`` by configurations."""
    present = np.flatnonzero(counts)
    need, met = counts[present].astype(float), np.zeros(len(present))
    where = {int(x): k for k, x in enumerate(present)}
    amounts: dict[tuple[int, ...], float] = Counter()
    for _ in range(ROUNDS if len(present) else 0):
        price = np.full(len(counts), -1.0)
        weight = np.exp(-8 * (met / need - (met / need).min())) * present
        price[present] = weight
        best, pick = _knapsack(price)
        led = weight + best[len(counts) - 1 - present]  # the best configuration with each length
        for k in np.argsort(-led, kind="stable")[:TAKEN]:
            config = Counter([int(present[k]), *_fill(len(counts) - 1 - int(present[k]), pick)])
            at = np.array([where[x] for x in config])
            times = np.array(list(config.values()))
            amount = STEP * float((need[at] / times).min())
            met[at] += amount * times
            amounts[tuple(sorted(config.elements(), reverse=True))] += amount
    scale = 1 / float(np.median(met / need)) if len(present) else 1.0
    return {c: a * scale for c, a in amounts.items()}


def rounded(amounts: dict[tuple[int, ...], float], counts: np.ndarray) -> tuple[Plan, np.ndarray]:
    """Whole copies of the configurations that leave no room, as far as pieces are there, and the counts that remain."""
    left, out = counts.copy(), []
    full = [c for c in amounts if sum(c) == len(counts) - 1]
    for config in sorted(full, key=lambda c: (-amounts[c], c)):
        copies = min(int(amounts[config]), *(int(left[x]) // k for x, k in Counter(config).items()))
        if copies:
            out.append((config, copies))
            for x in config:
                left[x] -= copies
    return out, left


def best_fit(counts: np.ndarray, begun: Plan) -> Plan:
    """Best fit of the longest first into the begun sequences and new ones, on counts: alike ones are filled together."""
    capacity, left = len(counts) - 1, counts.copy()
    open_: list[Plan] = [[] for _ in counts]  # by room left
    has = np.zeros(len(counts), bool)

    def put(config: tuple[int, ...], copies: int, room: int) -> None:
        open_[room].append((config, copies))
        has[room] = True

    for config, copies in begun:
        put(config, copies, capacity - sum(config))
    for length in np.flatnonzero(counts)[::-1].tolist():
        while left[length]:
            room = length + int(has[length:].argmax())
            if has[room]:
                config, copies = open_[room].pop()
                has[room] = bool(open_[room])
                fit = min(room // length, int(left[length]))
                used = min(copies, int(left[length]) // fit)
                if used < copies:
                    put(config, copies - used, room)
            else:
                config, room = (), capacity
                fit = min(capacity // length, int(left[length]))
                used = int(left[length]) // fit
            put(config + (length,) * fit, used, room - fit * length)
            left[length] -= fit * used
    return [x for same in open_ for x in same]


def plan(counts: np.ndarray) -> Plan:
    """Configurations and how many sequences take each; ``counts[length]`` pieces are all placed."""
    begun, left = rounded(fractional(counts), counts)
    return best_fit(left, begun)


def _lookup(made: Plan) -> np.ndarray:
    """Rows ``(length and first number, first sequence, places in each sequence, first offset)``, sorted."""
    found, taken, sequence = [], Counter(), 0
    for config, copies in made:
        offset = 0
        for length, times in sorted(Counter(config).items(), reverse=True):
            found.append((length << 44 | taken[length], sequence, times, offset))
            taken[length] += times * copies
            offset += times * length
        sequence += copies
    return np.array(sorted(found), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of every document, columns as in ``PACKED``.

    A null or empty text is the end token alone. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    pieces(docs, path, capacity).write.parquet(f"{folder}/pieces")
    cut = spark.read.parquet(f"{folder}/pieces")
    by_task = cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[r.length] = r.n
    table = _lookup(plan(counts))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = (cut.join(bases, ["length", "task"])
                .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("place")).alias("number")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            own = table[np.searchsorted(table[:, 0], length << 44 | number, side="right") - 1]
            at = (length << 44 | number) - own[:, 0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(own[:, 1] + at // own[:, 2]), pa.array(own[:, 3] + at % own[:, 2] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(run, PACKED)
