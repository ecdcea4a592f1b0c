import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa

from marquee.llm import exact_duplicates as ed


def brute(rows):
    """One result row per document, by comparing whole texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((doc_id, text or ""))
    out = []
    for content, same in groups.items():
        keep = min(same, key=lambda r: (-len(r[1]), r[0]))[0]
        digest = hashlib.sha256(content.encode()).hexdigest()
        out += [(i, keep, len(same), i == keep, digest) for i, _ in same]
    return sorted(out)


def test_same_as_comparing_whole_texts(spark):
    rng = random.Random(5)
    texts = ["a b", "ab", " a\tb\r\n", "a b", "A b", None, "", " \n", "naïve 漢字", "naïve漢 字", "x" * 300_000, "x" * 299_999 + "y"]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(i, "one hot text" + " " * (i % 3)) for i in range(400, 1200)]
    docs = spark.createDataFrame([(i, t, "c", 7) for i, t in rows], "doc_id long, text string, content string, seat int")
    # Many small ranges: the hot text's group crosses several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ed.exact_duplicates(docs.repartition(5))
        assert sorted(tuple(r) for r in got.collect()) == brute(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ed.exact_duplicates(docs.limit(0)).collect() == []


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t"), (None, "u"), (2, "t ")], "doc_id long, text string")
    got = ed.exact_duplicates(docs).collect()
    assert sorted((r.keep_id, r.group_size) for r in got if r.keep_id is not None) == [(2, 4)] * 4
    assert sum(r.kept for r in got) == 2


def test_groups_in_batches_of_any_size():
    texts = ["a", "a", "b", "c", "c", "c", "c", "d", "e", "e"]
    for size in range(1, 11):
        made = [pa.RecordBatch.from_arrays([pa.array(range(k, min(k + size, 10))), pa.array(texts[k:k + size]), pa.array(texts[k:k + size])],
                                           names=["doc_id", "text_sha256", "content"]) for k in range(0, 10, size)]
        got = [r for b in ed.mark_neighbours(iter(made), 0) for r in b.to_pylist()]
        assert [r["doc_id"] for r in got] == list(range(10))
        assert [r["keep_id"] for r in got] == [texts.index(t) for t in texts]
        assert [r["group_size"] for r in got] == [texts.count(t) for t in texts]
        # Only the first and the last group may go on in another task.
        assert [r["doc_id"] for r in got if r["seat"] is not None] == [0, 1, 8, 9]
