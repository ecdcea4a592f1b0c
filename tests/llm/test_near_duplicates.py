import random
import re

from marquee.llm import near_duplicates as nd


def brute(texts):
    """Shingle count and component of each text, from all pairs."""
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingles(t) for t in texts]
    home = list(range(len(texts)))

    def root(x):
        while home[x] != x:
            x = home[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                home[y] = x
    return [(len(s), root(i), root(i) == i) for i, s in enumerate(sets)]


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgÉß") for _ in range(rng.randint(1, 7)))
    common = " ".join(word() for _ in range(30))
    texts = []
    for n in (3, 5, 8, 12, 20, 40, 100, 400):
        base = [word() for _ in range(n)]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + n // 25)):
                copy[rng.randrange(n)] = word()
            texts.append("\n".join(copy).upper() if rng.random() < 0.2 and "ß" not in "".join(copy) and
                         "É" not in "".join(copy) else "  ".join(copy))
        texts.append(common + " " + " ".join(word() for _ in range(n)))
    rng.shuffle(texts)
    return texts + [None, "", " \n ", "one", "ONE", "a b c", "a b c", "a b", "b c a"]


def test_same_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 5)  # so that groups have several blocks
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles long")
    got = {r.doc_id: tuple(r)[1:] for r in nd.near_duplicates(docs.repartition(4)).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)
    kept = {r.doc_id for r in nd.keep_one(docs).collect()}
    assert kept == {i for i, r in enumerate(brute(texts)) if r[2]}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f")],
                                 "doc_id long, text string")
    got = sorted((tuple(r) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == [(7, 2, 7, True), (7, 2, 7, True), (9, 2, 7, False), (None, 2, None, True)]
    assert sorted((r.doc_id for r in nd.keep_one(docs).collect()), key=str) == [7, None]
    assert nd.near_duplicates(docs.limit(0)).collect() == []
