import zlib

from marquee.llm import virtual_shards as vs


def test_every_document_has_one_place(spark, scratch):
    texts = [None, ""] + ["é" * (k % 97) for k in range(3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, "x", 1), (5, "x", 1), (None, "y", 1)],
                                 "doc_id long, text string, shard int")
    slotted = vs.with_slots(docs)
    loads = vs.slot_loads(slotted)
    homes = vs.rebalance({}, {s: b for s, (b, _) in loads.items()}, 7)
    vs.save_map(spark, scratch + "/m", 1, homes, loads)
    got = vs.assign(slotted, vs.load_map(spark, scratch + "/m", 1)).collect()
    assert len(got) == len(texts) + 3
    size, places = [0] * 7, [[] for _ in range(7)]
    for r in got:
        size[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert max(size) - min(size) < 0.01 * sum(size) / 7
    by_id = {r.doc_id: r for r in got}
    assert (by_id[4]["size"], by_id[4].text_crc32) == (12, zlib.crc32("éé".encode()))
    assert (by_id[0]["size"], by_id[0].text_crc32) == (8, 0)


def test_growing_moves_few_slots():
    sizes = {s: 100 + s % 13 for s in range(4000)}
    old = vs.rebalance({}, sizes, 24)
    new = vs.rebalance(old, sizes, 25)
    moved = [s for s in sizes if old[s] != new[s]]
    assert len(moved) < 4000 / 25 * 1.1
    assert vs.rebalance({}, {}, 3) == {}
