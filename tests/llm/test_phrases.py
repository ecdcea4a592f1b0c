import random
import re
from collections import Counter

import numpy as np

from marquee.llm import phrases as ph

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, top=ph.TOP):
    """Every phrase counted and compared by plain loops."""
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= 30}
    out = []
    for (lang, *words), a in found.items():
        if any(g == lang and len(o) > len(words) and 100 * b >= 80 * a
               and any(o[i:i + len(words)] == words for i in range(len(o))) for (g, *o), b in found.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = f[lang, *words[:k]], f[lang, *words[k:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked = []
    for lang in total:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(r for r in out if r[0] == lang)[:top], 1):
            ranked.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(ranked)


def made_rows(n=700):
    rng = random.Random(3)
    words = ["the", "The", "sea", "of", "straße", "Ä", "漢字", "x y", "new", "york", "city", "hall", "<|a|>", "é"]
    fixed = ["new york city hall", "of the sea", "kept together", "one two three four five"]
    rows = []
    for _ in range(n):
        text = ""
        for _ in range(rng.randint(0, 12)):
            text += rng.choice(fixed if rng.random() < 0.4 else words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "!"])
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    return rows + [("en", None), (None, ""), ("fr", " \n. "), ("", "a b " * 40), ("de", "word " * 50_000), ("en", "z" * 300_000)]


def test_same_as_counting_every_phrase(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, phrase int, n int").repartition(4)
    assert sorted(tuple(r) for r in ph.collocations(docs).collect()) == brute(rows)
    assert sorted(tuple(r) for r in ph.collocations(docs, top=3).collect()) == brute(rows, 3)
    assert ph.collocations(docs.limit(0)).collect() == []


def test_small_containers_burst_and_leave_as_sorted_runs(monkeypatch):
    monkeypatch.setattr(ph, "BURST", 8)
    monkeypatch.setattr(ph, "ROW", 5)
    rows = made_rows(300)
    want = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            want.update((lang or "und", " ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    got = Counter()

    def count(row):
        for phrase, n in zip(row["phrases"].split("\n"), row["counts"].split("\n"), strict=True):
            got[row["lang"], phrase] += int(n)

    counter = ph.PhraseCounter((1, 2, 3), prefixes=16)
    for k, (lang, text) in enumerate(rows):
        data = np.frombuffer((text or "").encode(), np.uint8)
        counter.add(lang or "und", data, np.array([0, len(data)]))
        for run in counter.leave(40) if k % 50 == 49 else ():
            for r in run.to_pylist():
                count(r)
    for run in counter.leave():
        for r in run.to_pylist():
            count(r)
    assert got == want


def test_scores_are_exact_beyond_64_bits(spark):
    a = 9 * 10 ** 12 + 1
    counts = spark.createDataFrame([("en", "a", a + 5), ("en", "b", a + 7), ("en", "a b", a)], "lang string, phrase string, n long")
    assert ph.rank_phrases(counts).first().score == 2_000_000 * a // (2 * a + 12)
