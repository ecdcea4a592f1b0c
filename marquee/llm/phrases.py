"""Count the phrases of a corpus and rank those whose words belong together.

A task counts phrases in a burst trie: hash containers below a shallow trie of word
ids. When the trie has taken its room, whole subtrees leave it as sorted runs, largest
first; Spark deals the runs out by the phrases' first two words and merges them.

Phrases are counted by length, shorter ones first. No phrase is more frequent than a
part of it, so longer ones are counted only where their parts are frequent. Tasks learn
that from a table of bits with a fixed size: a false bit costs time, no phrase is lost.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import slices, table, utf8
from marquee.llm.hashing import Rolling, mix
from marquee.session import run_folder

LONGEST = 4
NO_LANG = "und"
#: Least count of a phrase, and phrases returned for each language.
FREQUENT = 30
TOP = 2000
#: Phrases in a container before it bursts, and in a task's trie before subtrees leave it.
BURST = 32_768
ROOM = 1_000_000
#: Phrases that share a row on their way, and such rows in a batch, at most.
ROW = 4096
#: Bits of a word's id by which a container's phrases are dealt out when it bursts.
DIGIT = 6
#: Bits of the table that tells frequent phrases; Spark builds it in blocks of 32,768 bits.
BITS = 1 << 27
#: First step of the final ranking, so that no task ranks all phrases of a language.
RANK_TASKS = 64

#: What each byte is: 0 part of a word, 1 a blank, 2 the end of a piece. No phrase crosses the end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

COUNTED = "lang string, prefix int, phrases string, counts string"


class Node:
    """A hash container of phrases of one length; once it has burst, branches by the digits of the first word's id."""

    __slots__ = ("depth", "table", "branches")

    def __init__(self, depth: int = 0):
        self.depth, self.table = depth, Counter()
        self.branches: list[Node] = []

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases, a row of 32-bit word ids each."""
        if not self.branches:
            self.table.update(phrases.view(f"V{4 * phrases.shape[1]}").ravel().tolist())
            # Beyond all digits one first word holds the whole container, and only the trie's room bounds it.
            if len(self.table) > BURST and DIGIT * self.depth < 32:
                seen, width, self.table = self.table, phrases.shape[1], Counter()
                self.branches = [Node(self.depth + 1) for _ in range(1 << DIGIT)]
                counts = np.fromiter(seen.values(), np.int64, len(seen))
                for branch, part in self._dealt(np.frombuffer(b"".join(seen), np.uint32).reshape(-1, width), counts):
                    branch.table.update(dict(zip(part[0].view(f"V{4 * width}").ravel().tolist(), part[1].tolist())))
        else:
            for branch, (part,) in self._dealt(phrases):
                branch.add(part)

    def _dealt(self, phrases: np.ndarray, *more: np.ndarray) -> Iterator[tuple[Node, list[np.ndarray]]]:
        digit = (phrases[:, 0] >> np.uint32(DIGIT * self.depth) & np.uint32((1 << DIGIT) - 1)).astype(np.uint8)
        order = np.argsort(digit, kind="stable")
        bounds = np.searchsorted(digit[order], np.arange((1 << DIGIT) + 1))
        for branch, a, b in zip(self.branches, bounds.tolist(), bounds[1:].tolist()):
            if a < b:
                yield branch, [x[order[a:b]] for x in (phrases, *more)]

    def size(self) -> int:
        return len(self.table) + sum(b.size() for b in self.branches)

    def tables(self) -> Iterator[Counter[bytes]]:
        yield self.table
        for branch in self.branches:
            yield from branch.tables()


class Words:
    """Ids of the words of each language, and their hashes, which are the same in every task."""

    def __init__(self):
        self.ids: dict[str, dict[str, int]] = {}
        self.names: list[str] = []
        self.langs = np.empty(0, np.int64)
        self.texts: list[str] = []
        self.hashes = np.empty(0, np.uint64)

    def number(self, lang: str, words: pa.Array) -> np.ndarray:
        """The id of each word."""
        if lang not in self.ids:
            self.ids[lang] = {}
            self.names.append(lang)
        coded, known = words.dictionary_encode(), self.ids[lang]
        texts = coded.dictionary.to_pylist()
        new = [k for k, w in enumerate(texts) if w not in known]
        known.update(zip([texts[k] for k in new], range(len(self.texts), len(self.texts) + len(new))))
        self.texts += [texts[k] for k in new]
        self.langs = np.append(self.langs, np.full(len(new), self.names.index(lang)))
        data, offsets = utf8(coded.dictionary.take(pa.array(new, pa.int64())))
        seed = np.array([zlib.crc32(lang.encode()) + 1], np.uint64)
        self.hashes = np.concatenate([self.hashes, mix(Rolling(data).spans(offsets[:-1], offsets[1:]) ^ mix(seed))])
        return np.array([known[w] for w in texts], np.uint32)[coded.indices.to_numpy()]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of neighbouring texts, and whether the next word follows each in the same piece."""
    kinds = KINDS[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kinds == 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(before & (first | ~inside))
    first[:-1] |= kinds == 2
    breaks = np.flatnonzero(first)  # starts of texts and ends of pieces
    follows = np.zeros(len(starts), bool)
    piece = np.searchsorted(breaks, starts, side="right")
    follows[:-1] = piece[1:] == piece[:-1]
    spans = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=spans[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(spans), pa.py_buffer(LOWER[data[inside[:-1]]]))
    return words, follows


def has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table of bits knows these hashes."""
    at = (hashes & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


class PhraseCounter:
    """Counts a task's phrases of some lengths; ``bits`` knows the frequent phrases of ``known`` words."""

    def __init__(self, lengths: tuple[int, ...], known: int = 0, bits: np.ndarray | None = None, prefixes: int = 1024):
        self.known, self.bits, self.prefixes, self.words = known, bits, prefixes, Words()
        self.tries = {length: Node() for length in lengths}

    def add(self, lang: str, data: np.ndarray, offsets: np.ndarray) -> None:
        """Count neighbouring texts of one language."""
        words, follows = split_words(data, offsets)
        if not len(words):
            return
        ids = self.words.number(lang, words)
        # Whether a phrase of so many words may start at each word.
        if self.known == 2:
            hashes = self.words.hashes[ids]
            good = follows & has_bit(self.bits, pair_hash(hashes, np.roll(hashes, -1)))
        else:
            good = has_bit(self.bits, self.words.hashes)[ids] if self.known else np.ones(len(ids), bool)
        for length in range(max(1, self.known), max(self.tries) + 1):
            if length > max(1, self.known):
                good = good[:-1] & good[1:] & follows[:len(good) - 1]
            if length in self.tries:
                at = np.flatnonzero(good)
                self.tries[length].add(np.stack([ids[at + k] for k in range(length)], axis=1))

    def leave(self, room: int = 0) -> Iterator[pa.RecordBatch]:
        """Whole subtrees as sorted runs, largest first, until at most ``room`` phrases stay."""
        if len(self.words.texts) > ROOM:
            room = 0
        trees = [(tree.size(), length, k) for length, trie in self.tries.items() for k, tree in enumerate(trie.branches or [trie])]
        left = sum(size for size, *_ in trees)
        gone: dict[int, list[Node]] = {length: [] for length in self.tries}
        for size, length, k in sorted(trees, reverse=True):
            if left <= room:
                break
            left -= size
            trie = self.tries[length]
            gone[length].append(trie.branches[k] if trie.branches else trie)
            if trie.branches:
                trie.branches[k] = Node(1)
            else:
                self.tries[length] = Node()
        for length, subtrees in gone.items():
            yield from self._run(length, [t for tree in subtrees for t in tree.tables()])
        if not room:
            self.words = Words()

    def _run(self, length: int, tables: list[Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        """Phrases as rows of ``COUNTED``, sorted by language and prefix; those of one prefix share a row."""
        ids = np.frombuffer(b"".join([p for t in tables for p in t]), np.uint32).reshape(-1, length)
        counts = np.array([n for t in tables for n in t.values()], np.int64)
        lang = self.words.langs[ids[:, 0]]
        prefix = self.words.hashes[ids[:, 0]] if length == 1 else pair_hash(*self.words.hashes[ids[:, :2].T])
        prefix = (prefix & np.uint64(self.prefixes - 1)).astype(np.int64)
        order = np.argsort(lang * self.prefixes + prefix, kind="stable")
        ids, counts, lang, prefix = ids[order], counts[order], lang[order], prefix[order]
        new = np.append(True, (np.diff(prefix) != 0) | (np.diff(lang) != 0))
        starts = np.union1d(np.flatnonzero(new), np.arange(0, len(ids), ROW)) if len(ids) else np.empty(0, np.int64)
        for k in range(0, len(starts), ROW):
            at = starts[k:k + ROW + 1]
            at = at if len(at) > ROW else np.append(at, len(ids))
            first, words = int(at[0]), self.words.texts
            texts = [" ".join([words[w] for w in p]) for p in ids[first:at[-1]].tolist()]
            times = [str(n) for n in counts[first:at[-1]].tolist()]
            spans = list(zip((at[:-1] - first).tolist(), (at[1:] - first).tolist()))
            yield table(COUNTED, [self.words.names[x] for x in lang[at[:-1]].tolist()], prefix[at[:-1]],
                        ["\n".join(texts[a:b]) for a, b in spans], ["\n".join(times[a:b]) for a, b in spans])


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of a phrase of two words."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def count_phrases(docs: DataFrame, lengths: tuple[int, ...], known: int = 0, frequent: DataFrame | None = None) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of some lengths whose parts of ``known`` words are in ``frequent``.

    The tasks' runs are dealt out and merged by ``prefix``, a hash of a phrase's first two words. Its range
    grows with the number of shuffle partitions.
    """
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(None if frequent is None else bit_table(frequent))
    prefixes = 1 << max(10, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(lengths, known, bits.value, prefixes)
        for batch in batches:
            langs = batch.column(0).fill_null(NO_LANG)
            for lang in langs.unique().to_pylist():
                data, offsets = utf8(batch.column(1).filter(pc.equal(langs, lang)))
                for a, b in slices(offsets, 4 << 20):
                    counter.add(lang, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    if max(sum(t.size() for t in counter.tries.values()), len(counter.words.texts)) > ROOM:
                        yield from counter.leave(ROOM // 2)
        yield from counter.leave()

    runs = docs.select("lang", "text").mapInArrow(run, COUNTED).repartition("prefix")
    pairs = F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.split("counts", "\n").alias("n"))
    return (runs.select("prefix", "lang", F.inline(pairs)).groupBy("prefix", "lang", "phrase")
            .agg(F.sum(F.col("n").cast("long")).alias("n")).drop("prefix"))


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits, one set by each phrase of one or two words; its size doesn't depend on their number."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                split = pc.split_pattern(batch.column(1).filter(pc.equal(langs, lang)).cast(pa.large_string()), " ")
                words = Words()
                ids = words.number(lang, split.flatten())
                hashes = words.hashes[ids]
                length = len(hashes) // max(1, len(split))
                own = hashes if length == 1 else pair_hash(hashes[::2], hashes[1::2])
                yield table("place long", (own & np.uint64(BITS - 1)).astype(np.int64) + 1)

    blocks = (phrases.select("lang", "phrase").mapInArrow(places, "place long").groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros((BITS >> 15, 4096), np.uint8)
    for r in blocks.collect():
        bits[r.block - 1] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


def rank_phrases(frequent: DataFrame, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, score)``: the best phrases among ``(lang, phrase, n)``, which holds all their parts.

    A phrase is worth its count over those of the two parts of its weakest cut. One that
    mostly occurs within a longer phrase is left out.
    """
    counted = frequent.select("lang", "phrase", "n", F.size(F.split("phrase", " ")).alias("words"))
    several = counted.where("words > 1").withColumnRenamed("n", "a")
    cuts = several.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
                        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    scored = (parts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              # Decimals, since the product may pass 64 bits.
              .withColumn("score", F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    within = (several.where("words > 2").select("lang", "a", F.split("phrase", " ").alias("w"), "words")
              .select("lang", "a", F.explode(F.expr(
                  "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))")).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = weakest.join(within, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a")
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    best = own
    for groups in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_TASKS))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's best phrases of two to four words.

    A-Z count as a-z. Counts are exact and cover all whole texts: ``a`` those of the phrase,
    ``l`` and ``r`` those of its parts at the weakest cut, ``n`` all words of the language.
    A null language is ``und``; null and empty texts have no words. Repeated rows count each.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")
    frequent: DataFrame | None = None
    for known, lengths in enumerate([(1,), (2,), tuple(range(3, LONGEST + 1))]):
        counted = count_phrases(docs, lengths, known, frequent)
        path = f"{folder}/counts/longest={lengths[-1]}"
        (counted if known == 0 else counted.where(F.col("n") >= FREQUENT)).write.parquet(path)
        frequent = spark.read.parquet(path).where(F.col("n") >= FREQUENT)
    counts = spark.read.parquet(f"{folder}/counts")
    totals = counts.where("longest = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    best = rank_phrases(counts.where(F.col("n") >= FREQUENT), top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
