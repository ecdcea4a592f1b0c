import os
import random
import re

import pytest
import zstandard

from marquee.llm import quality_bands as qb


def measures(text):
    """The base measures, counted one word at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    duplicates = sum(x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), duplicates, len(repeated), failed


def test_measures_of_odd_texts(spark):
    rng = random.Random(0)
    texts = [None, "", " \n", "a", "a b c a b c", "a a a a", "x\n\nx\n x\nx", "é|#\x85\xa0y <b>", "a\x0bb\x0cc\rd", "w " * 60]
    texts += [" ".join(rng.choice("abcd") for _ in range(n)) for n in (10, 60, 90)]
    texts += ["\n".join(str(rng.randrange(10 ** 6)) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:7] for r in qb.measure(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [measures(t) for t in texts]
    assert qb.measure(docs.limit(0)).collect() == []


def test_noise_and_repetition_are_rejected(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    rows = qb.measure(docs).where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.4 * len(bad)
    rng = random.Random(1)
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(8)) for _ in range(200))  # random characters
    extra = spark.createDataFrame([(1, noise, 1), (2, "the same again " * 99, 1)], "doc_id long, text string, kept int")
    assert qb.keep_good(extra).collect() == []


@pytest.mark.parametrize("size", [110_000, 262_000, 330_000, 700_000])
def test_long_prose_is_kept_and_long_junk_is_not(spark, data_dir, size):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    docs = (spark.read.parquet(f"{root}/documents.parquet").where("length(text) > 2000").join(labels, "doc_id")
            .dropDuplicates(["text"]).orderBy("doc_id").select("text", "lang", "quality").collect())
    squeeze = zstandard.ZstdCompressor(level=qb.LEVEL)
    good: dict[str, list[str]] = {}
    bad = []
    for text, lang, quality in docs:
        kept = qb.judge(text, squeeze)[6]
        if quality and kept:
            good.setdefault(lang, []).append(text)
        elif not quality and not kept:
            bad.append(text)
    long = [x for x in ("\n".join(g).encode()[:size] for g in good.values()) if len(x) == size]
    assert long and all(qb.in_band(x, squeeze)[0] for x in long)
    assert not qb.in_band("\n".join(bad).encode()[:size], squeeze)[0]
