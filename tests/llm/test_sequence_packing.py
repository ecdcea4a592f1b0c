import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from marquee.llm import sequence_packing as sp


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [None, "", " ", "Hello  world \n\n x", "a<|endoftext|>b", "naïve 漢字 ‍👩‍🚀 ١٢٣", "z" * 5000, "word " * 2047,
         "word " * 2048, "don't we'll\t\ttabs", "\0\x01"] + ["some text here " * n for n in range(1, 60)]


def test_pieces_cover_all_ids_without_gaps(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, offset int")
    library = tokenizers.Tokenizer.from_file(vocabulary)
    got = defaultdict(list)
    places = defaultdict(list)
    for r in sp.pack(docs.repartition(3), vocabulary).collect():
        got[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        found = sorted(got[i], key=lambda r: r.piece)
        assert [r.start for r in found] == list(np.cumsum([0] + [r.length for r in found])[:-1])
        assert sum(r.length for r in found) == len(ids)
        assert len(found) == 1 or all(r.length == 2048 for r in found[1:])
        assert [r.ids_crc32 for r in found] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in found]
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == list(np.cumsum([0] + [n for _, n in held])[:-1])
        assert sum(n for _, n in held) <= 2048
    assert sp.pack(docs.limit(0), vocabulary).collect() == []


def test_very_long_white_space(spark, vocabulary):
    texts = [" " * 2_000_000, "\n" * 2_000_000, "a" + " \n\t" * 700_000 + "b"]
    library = tokenizers.Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(tuple(r)[:5] for r in sp.pieces(docs, vocabulary).drop("task", "place").collect())
    want = []
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [0], "<u4")
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(sp.cut_pieces(len(ids), sp.CAPACITY))]
    assert got == want


def test_plan_places_every_length_in_few_sequences():
    rng = random.Random(1)
    counts = np.zeros(2049, np.int64)
    for _ in range(60_000):
        counts[min(2048, int(rng.lognormvariate(6.2, 0.8)) + 1)] += 1
    made = sp.plan(counts)
    placed = np.zeros(2049, np.int64)
    for config, copies in made:
        assert sum(config) <= 2048
        for x in config:
            placed[x] += copies
    assert (placed == counts).all()
    least = -(-int((counts * np.arange(2049)).sum()) // 2048)
    assert sum(n for _, n in made) <= 1.002 * least


def test_plan_of_nothing_and_of_full_pieces():
    assert sp.plan(np.zeros(11, np.int64)) == []
    counts = np.zeros(11, np.int64)
    counts[10] = counts[6] = 5
    assert sum(n for _, n in sp.plan(counts)) == 10
