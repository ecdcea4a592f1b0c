"""Encode and decode texts with content-defined chunks that documents share.

A rolling hash cuts texts into chunks at places that depend on the nearby bytes
alone, so documents that share a passage share its chunks. The chunks that save
the most work are encoded once, and all workers get their ids. Every text is then
put together from chunks. At a join a word may be cut in two; the words around it
are encoded anew, over more chunks if need be, until both sides of the repaired
stretch are white space. There the ids agree with those of the whole text, because
the tokenizers meant here split at white space and drop it.

What the workers get has a fixed size. Other chunks are encoded where they occur,
word by word through a cache of bounded size.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import rows, slices, table, utf8
from marquee.llm.hashing import Rolling, mix

#: A cut follows where the hash of this many bytes has this many zero bits: about every 1,000 bytes.
WIDTH, BITS = 16, 10
#: Chunks that all workers get, and the longest one, in bytes.
SHARED = 16_384
LONGEST = 8192
#: Words that a worker remembers from lately, once more from before that, and the longest one, in bytes.
CACHE_WORDS = 300_000
LONGEST_WORD = 64

#: White space, letters, and the full stop and comma, by byte.
SPACE, LETTER, MARK = (np.isin(np.arange(256), list(c)) for c in (
    b"\t\n\v\f\r ", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Where these stand, case may matter: special tokens, and the first bytes of accents that join the letter before.
CASED = (b"<|", b"\xcc", b"\xcd")
CODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of neighbouring texts: bounds of all chunks, the first chunk of each text and the chunks' hashes."""
    rolling = Rolling(data)
    hashes = mix(rolling.windows(WIDTH))
    cuts = np.flatnonzero(hashes >> np.uint64(64 - BITS) == 0) + WIDTH
    while len(inner := np.flatnonzero((cuts < len(data)) & (data[np.minimum(cuts, len(data) - 1)] & 0xC0 == 0x80))):
        cuts[inner] += 1  # no cut within a character
    bounds = np.unique(np.concatenate([cuts, offsets]))
    return bounds, np.searchsorted(bounds, offsets), rolling.spans(bounds[:-1], bounds[1:]).view(np.int64)


class Codec:
    """Encodes and decodes with one tokenizer, reusing words and shared chunks."""

    def __init__(self, path: str):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        if ids("ab, \n cd") != ids("ab") + ids(",") + ids("cd") or self.tokenizer.decoder is not None:
            raise ValueError("this tokenizer doesn't split texts at white space and drop it")
        self.uncased = ids("The End") == ids("the end")
        self.ids: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        tokens = (self.tokenizer.id_to_token(k) for k in range(max(self.tokenizer.get_vocab().values()) + 1))
        #: Without a decoder, decoding joins the tokens by spaces.
        self.tokens = pa.array([b"" if t is None else t.encode() + b" " for t in tokens], pa.large_binary())

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that aren't known yet."""
        if len(self.ids) > CACHE_WORDS:
            self.before, self.ids = self.ids, {}
        new = []
        for w in words.difference(self.ids):  # looks up these words, not the whole cache
            if w in self.before:
                self.ids[w] = self.before[w]
            else:
                new.append(w)
        for k in range(0, len(new), 10_000):
            part = new[k:k + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.ids.update(zip(part, (struct.pack(f"<{len(i)}I", *i) for i in (e.ids for e in found))))

    def forget(self, words: list[bytes]) -> None:
        for w in words:
            if len(w) > LONGEST_WORD:
                del self.ids[w]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of neighbouring texts.

    A full stop or comma between a letter and white space is a word of its own, as tokenizers part them.
    """
    inside = np.append(~SPACE[data], False)
    before = np.append(False, inside[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    if len(data) > 2:
        first[1:-2] |= MARK[data[1:-1]] & LETTER[data[:-2]] & SPACE[data[2:]]
    return np.flatnonzero(inside & (first | ~before)), np.flatnonzero(before & (first | ~inside))


def encode_texts(codec: Codec, shared: dict[int, bytes], data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ids of neighbouring texts, put together from shared chunks and from words around the chunks' joins."""
    bounds, _, keys = cut(data, offsets)
    whole = data.tobytes()
    if codec.uncased and not any(c in whole for c in CASED):
        data = LOWER[data]  # fewer words to learn
    starts, ends = find_words(data, offsets)
    # A shared chunk stands for its words between its first and last white space; these are whole.
    code = np.full(len(starts), -1)
    alone = np.ones(len(starts), bool)
    spaces = np.flatnonzero(SPACE[data])
    chunks = []
    for k in [k for k, key in enumerate(keys.tolist()) if key in shared]:
        a, b = np.searchsorted(spaces, bounds[k:k + 2])
        if a < b:
            i, j = np.searchsorted(starts, (spaces[a], spaces[b - 1]))
            if i < j:
                alone[i:j] = False
                code[i] = len(chunks)
                chunks.append(shared[int(keys[k])])
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[alone]] += 1
    edges[ends[alone]] -= 1
    sizes = np.append(0, np.cumsum((ends - starts)[alone]))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes) - 1, [
        None, pa.py_buffer(sizes), pa.py_buffer(data[np.cumsum(edges[:-1], dtype=np.int8) > 0])]).dictionary_encode()
    distinct = words.dictionary.to_pylist()
    codec.learn(set(distinct))
    code[alone] = words.indices.to_numpy() + len(chunks)
    used = code >= 0
    place = np.searchsorted(starts[used], offsets)
    units = pa.array(chunks + [codec.ids[w] for w in distinct], pa.large_binary()).take(pa.array(code[used]))
    codec.forget(distinct)
    _, at, joined = units.buffers()
    at = np.frombuffer(at, np.int64)[place] // 4
    ids = np.frombuffer(joined, "<u4") if joined is not None and at[-1] else np.empty(0, "<u4")
    return [ids[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]


_codecs: dict[tuple[str, str], Codec] = {}


def worker_codec(path: str, run: str) -> Codec:
    """The codec of this worker process, kept from task to task of one run."""
    if (path, run) not in _codecs:
        _codecs.clear()
        _codecs[path, run] = Codec(path)
    return _codecs[path, run]


def shared_chunks(docs: DataFrame, path: str, run_id: str, most: int = SHARED) -> dict[int, bytes]:
    """Encode once the ``most`` chunks whose repeats hold the most bytes over all documents."""
    seen = "chunk long, size int"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in slices(offsets, 1 << 20):
                bounds, _, keys = cut(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield table(seen, keys, np.diff(bounds))

    saved = (F.count(F.lit(1)) - 1) * F.max("size")
    top = (docs.select("text").mapInArrow(count, seen).where(F.col("size").between(64, LONGEST))
           .groupBy("chunk").agg(saved.alias("saved")).where("saved > 0").orderBy(F.desc("saved"), "chunk").limit(most))
    wanted = docs.sparkSession.sparkContext.broadcast(frozenset(r.chunk for r in top.collect()))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = set(wanted.value)
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in slices(offsets, 1 << 20) if left else ():
                part = data[offsets[a]:offsets[b]]
                bounds, _, keys = cut(part, offsets[a:b + 1] - offsets[a])
                found = []
                for k, key in enumerate(keys.tolist()):
                    if key in left:
                        left.remove(key)
                        found.append((key, part[bounds[k]:bounds[k + 1]].tobytes()))
                yield rows("chunk long, body binary", found)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(path, run_id)
        for batch in batches:
            found = []
            for key, body in zip(*(c.to_pylist() for c in batch.columns)):
                spaces = np.flatnonzero(SPACE[np.frombuffer(body, np.uint8)])
                if len(spaces):
                    found.append((key, body[spaces[0]:spaces[-1]]))
            data = np.frombuffer(b"".join([b for _, b in found]), np.uint8)
            offsets = np.cumsum([0] + [len(b) for _, b in found])
            coded = encode_texts(codec, {}, data, offsets)
            yield rows("chunk long, ids binary", [(k, c.tobytes()) for (k, _), c in zip(found, coded)])

    once = docs.select("text").mapInArrow(fetch, "chunk long, body binary").dropDuplicates(["chunk"])
    return {r.chunk: bytes(r.ids) for r in once.mapInArrow(encode, "chunk long, ids binary").collect()}


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every whole text, columns as in ``CODED``.

    Special tokens are neither added nor skipped. A null text is empty and has no
    tokens. Repeated rows are coded each.
    """
    context, run_id = docs.sparkSession.sparkContext, uuid.uuid4().hex
    chunks = context.broadcast(shared_chunks(docs, path, run_id))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, shared = worker_codec(path, run_id), chunks.value
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0).to_pylist()
            for a, b in slices(offsets, 1 << 20):
                yield rows(CODED, coded(codec, shared, ids[a:b], data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))

    return docs.select("doc_id", "text").mapInArrow(run, CODED)


def coded(codec: Codec, shared: dict[int, bytes], docs: list[int], data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
    """The rows of neighbouring texts."""
    out = []
    for doc, ids in zip(docs, encode_texts(codec, shared, data, offsets)):
        _, at, text = codec.tokens.take(pa.array(ids)).buffers()
        end = int(np.frombuffer(at, np.int64)[len(ids)]) if len(ids) else 0
        text = memoryview(text or b"")[:max(0, end - 1)]  # without the last space
        out.append((doc, len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
    return out
