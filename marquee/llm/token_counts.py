"""Token counts by a two-tier lookup of pre-tokens.

A text's pre-tokens are its words with the spaces before them. A sentencepiece
BPE model whose pieces never hold a space after another character encodes each
of them on its own, so a text's count is the sum of theirs. The lengths of
frequent pre-tokens travel to the workers as one compact table; the rest are
encoded once per worker, into a cache of bounded size. The table comes from all
documents: each task sums up its own in a bounded list of words and counts, and
these lists are merged as wholes, some at a time. No pre-token is shuffled.
"""

from __future__ import annotations

import collections
import itertools
import math
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from marquee.llm.batches import table, texts
from marquee.session import run_folder

SPACE = "▁"
#: Pre-tokens in the table that all workers get.
TABLE_WORDS = 65_536
#: Longest pre-token that the table or a cache may hold, in characters.
LONGEST = 64
#: Pre-tokens in a worker's cache before it starts anew.
CACHE_WORDS = 300_000
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*")

#: Lists of frequent pre-tokens that one task merges.
MERGED_LISTS = 16

SCHEMA = "doc_id long, n_bytes long, n_tokens long"
LISTS = "words array<string>, counts array<long>"


def open_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """Load a model and make sure that its texts fall apart at spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(SPACE in p.lstrip(SPACE) for p in map(model.id_to_piece, range(model.get_piece_size()))):
        raise ValueError("a piece of this model reaches over a space")
    if len(model.encode("a  b ", out_type=str)) != sum(len(model.encode(x, out_type=str)) for x in ("a", " b", "")) + 1:
        raise ValueError("this model doesn't keep spaces as they are")
    return model


def pre_tokens(text: str) -> list[str]:
    """A text's pre-tokens, each without its first space; that one is always there, also before the first word."""
    if SPACE not in text and "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    spaced = SPACE + text.replace(" ", SPACE)
    return [m[1:].replace(SPACE, " ") for m in SEGMENT.findall(spaced)] if text else []


class Counter:
    """Counts tokens; starts from a table of frequent pre-tokens and keeps the lengths that it had to look up."""

    def __init__(self, path: str, frequent: dict[str, int]):
        self.model, self.frequent, self.known = open_model(path), frequent, dict(frequent)

    def lengths(self, words: list[str]) -> list[int]:
        # An empty pre-token is a lone space, which the library would drop from an empty text.
        return [len(ids) if w else 1 for w, ids in zip(words, self.model.encode(words, num_threads=1))]

    def count(self, found: list[str]) -> list[int]:
        split = [pre_tokens(t) for t in found]
        if len(self.known) > len(self.frequent) + CACHE_WORDS:
            self.known = dict(self.frequent)
        known = self.known
        missing = list({w for words in split for w in words if w not in known})
        known.update(zip(missing, self.lengths(missing)))
        counts = [sum(map(known.__getitem__, words)) for words in split]
        for w in missing:
            if len(w) > LONGEST:
                del known[w]
        return counts


_counters: dict[tuple, Counter] = {}


def worker_counter(path: str, key: str, frequent: dict[str, int]) -> Counter:
    """The counter of this worker process, kept from task to task of one run."""
    if (path, key) not in _counters:
        _counters.clear()
        _counters[path, key] = Counter(path, frequent)
    return _counters[path, key]


def most_frequent(parts: Iterable[Iterable[str] | dict[str, int]], keep: int) -> list[tuple[str, int]]:
    """At most ``keep`` words of all parts with their counts, in memory for twice as many and those of one part.

    A part is a run of words, or words with their counts. A word that makes up more than a
    share of 1 / ``keep`` is always among them; its count may be too low by that share.
    """
    seen: collections.Counter = collections.Counter()
    for part in parts:
        seen.update(part)
        if len(seen) > 2 * keep:
            least = sorted(seen.values(), reverse=True)[keep]
            seen = collections.Counter({w: n - least for w, n in seen.items() if n > least})
    return seen.most_common(keep)


def frequent_lengths(docs: DataFrame, path: str, words: int = TABLE_WORDS) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens of all documents."""
    spark = docs.sparkSession
    folder = run_folder(spark, "frequent-words")
    keep = max(words, TABLE_WORDS)

    def one_list(parts: Iterable[Iterable[str] | dict[str, int]]) -> pa.RecordBatch:
        found = most_frequent(parts, keep)
        return pa.RecordBatch.from_arrays([pa.array([[w for w, _ in found]], pa.list_(pa.string())),
                                           pa.array([[n for _, n in found]], pa.list_(pa.int64()))], names=["words", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield one_list((w for w in pre_tokens(t) if 0 < len(w) <= LONGEST) for b in batches for t in texts(b.column(0)))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield one_list(dict(zip(w.as_py(), n.as_py())) for b in batches for w, n in zip(*b.columns))

    docs.select("text").mapInArrow(summed, LISTS).write.parquet(f"{folder}/0")
    for level in itertools.count():
        lists = spark.read.schema(LISTS).parquet(f"{folder}/{level}")
        n = lists.count()
        if n <= 1:
            break
        lists.coalesce(math.ceil(n / MERGED_LISTS)).mapInArrow(merged, LISTS).write.parquet(f"{folder}/{level + 1}")
    found = [w for r in lists.collect() for w, n in zip(r.words[:words], r.counts) if n > 1]
    return dict(zip(found, Counter(path, {}).lengths(found)))


def count_tokens(docs: DataFrame, path: str, frequent: dict[str, int] | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every whole text, without begin or end tokens.

    Null and empty texts have no tokens. Repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path) if frequent is None else frequent)
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(path, key, shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = texts(part.column(1))
                yield table(SCHEMA, part.column(0), [len(t.encode()) for t in found], counter.count(found))

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
