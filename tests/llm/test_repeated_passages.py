import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from marquee.llm import repeated_passages as rp


def brute(texts):
    """Per text: bytes, removed bytes, runs and the rest's digest, from a count of all windows."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + rp.LENGTH] for d in data for i in range(len(d) - rp.LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - rp.LENGTH + 1):
            if seen[d[i:i + rp.LENGTH]] > 1:
                gone[i:i + rp.LENGTH] = b"\1" * rp.LENGTH
        rest = bytes(c for c, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(rest).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [text(n) for n in (25, 40, 60, 200)]
    texts = [text(rng.randint(1, 300)) for _ in range(40)]
    for k in range(60):  # passages in other surroundings
        texts.append(text(rng.randint(0, 50)) + rng.choice(passages) + text(rng.randint(0, 50)))
    base = text(400)
    for k in range(12):  # near copies
        w = base.split(" ")
        w[rng.randrange(400)] = rng.choice(words)
        texts.append(" ".join(w))
    exact = "x" * 100 + text(30)
    return texts + [None, "", "short", "a" * 199, "a" * 350, "b" * 200, passages[0] * 3, exact, exact,
                    "y" * 200 + "z", "z" + "y" * 200]


def test_same_as_counting_all_windows(spark, monkeypatch):
    monkeypatch.setattr(rp, "COMMON", 20)  # so that both ways of comparing windows are used
    monkeypatch.setattr(rp, "ORDERED", 3000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: tuple(r)[1:] for r in rp.remove_repeats(docs.repartition(5)).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_blocks_do_not_change_the_outcome(spark, monkeypatch):
    monkeypatch.setattr(rp, "BLOCK", 700)
    texts = made_up_texts()[:80]
    data = b"".join(t.encode() for t in texts)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    text, first, windows, _, _ = rp.parse(np.frombuffer(data, np.uint8), offsets)
    covered = Counter((t, i) for t, f, w in zip(text, first, windows) for i in range(f, f + w))
    assert covered == Counter((t, i) for t, x in enumerate(texts) for i in range(len(x.encode()) - rp.LENGTH + 1))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ab" * 150), (1, "ab" * 150), (None, "q" * 50)], "doc_id long, text string")
    assert sorted(r.n_removed for r in rp.remove_repeats(docs).collect()) == [0, 300, 300]
    assert rp.remove_repeats(docs.limit(0)).collect() == []


def test_cut_texts_keep_columns_and_characters(spark):
    shared = "é" * 150
    docs = spark.createDataFrame([(1, "a" + shared + "b", 152), (2, "ç" + shared, 151), (3, None, None)],
                                 "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in rp.cut_texts(docs).collect()}
    assert got[1].text == "ab" and got[1].n_chars == 2
    assert got[2].text == "ç" and got[3].text is None and got[3].n_chars is None


def test_texts_are_parsed_once(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    parsed, read = rp._parsed, spark.sparkContext.accumulator(0)

    def counted(docs):
        def run(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch

        return parsed(docs).mapInArrow(run, rp.PARSE)

    phrases = parsed(docs).count()
    monkeypatch.setattr(rp, "_parsed", counted)
    rp.remove_repeats(docs).collect()
    assert read.value == phrases


def test_ranges_are_merged_text_by_text():
    run = lambda first, windows: first << 8 | windows
    spans = pa.array([[run(0, 1), run(0, 3), run(202, 1), run(403, 2)], None, [], [run(5, 1)]], pa.list_(pa.int64()))
    assert rp.merged(spans) == [[(0, 402), (403, 604)], [], [], [(5, 205)]]
    assert rp.merged(spans[1:3]) == [[], []]
    assert rp.merged(spans[3:]) == [[(5, 205)]]
