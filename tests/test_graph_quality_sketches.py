import json
import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from marquee.operators import graph as G
from marquee.operators import listings as L
from marquee.operators import quality as Q
from marquee.operators import records as R
from marquee.operators import snapshots as S
from tests.fixtures import EDGE_RECORDS, record, rows_df

T1 = datetime(2024, 11, 6, 1)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    return {n: (min(members[c]), len(members[c])) for n, c in comp.items()}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # a long chain checks convergence beyond a few rounds
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60, 100)]
    got = G.connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                 spark.createDataFrame(edges, "src string, dst string")).collect()
    expected = _union_find(nodes, edges)
    assert {r.node: (r.component, r.component_size) for r in got} == expected


def test_star_edges_link_groups(spark):
    members = spark.createDataFrame([("g1", "b"), ("g1", "a"), ("g1", "c"), ("g2", "d")], "grp string, node string")
    assert sorted(tuple(r) for r in G.star_edges(members, "grp", "node").collect()) == [("b", "a"), ("c", "a")]


def test_duplicate_audit_and_slot_overflow(spark):
    a, b = EDGE_RECORDS[0], EDGE_RECORDS[1]
    a2 = dict(a, ticket_sales={})
    rows = [("f1", 1, T1, a), ("f1", 2, T1, a), ("f2", 1, T1, a2), ("f2", 2, T1, b)]
    recs = R.line_records(rows_df(spark, rows), keep_raw=True)
    dup = Q.duplicate_records(recs).collect()
    assert [(r.id_event, r.date_event_pull, r.n_rows, r.n_files, r.identical) for r in dup] == [
        ("E1", "2024-11-05T00:00:00Z", 3, 2, False)]
    over = Q.slot_overflow(recs).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no, r.n_performers, r.dropped_names) for r in over] == [
        ("f1", 1, 3, ["Cedar"]), ("f1", 2, 3, ["Cedar"]), ("f2", 1, 3, ["Cedar"])]


def test_duplicate_audit_shuffles_no_record_text(spark):
    a, b = EDGE_RECORDS[0], EDGE_RECORDS[1]
    rows = [("f1", 1, T1, a), ("f2", 1, T1, a), ("f1", 2, T1, b), ("f1", 3, T1, json.dumps(b) + " "),
            ("f1", 4, T1, "{}"), ("f2", 2, T1, "{}"), ("f2", 3, T1, ""), ("f2", 4, T1, EDGE_RECORDS[2])]
    # Records without an id form a group too. A line without any text joins it and differs from none.
    lines = rows_df(spark, rows).withColumn("raw_record", F.expr("nullif(raw_record, '')"))
    dup = Q.duplicate_records(R.line_records(lines, keep_raw=True))
    above_first_shuffle = dup._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[0]
    assert "Aggregate" in above_first_shuffle and "raw_record" not in above_first_shuffle
    assert {(r.id_event, r.date_event_pull, r.n_rows, r.n_files, r.identical) for r in dup.collect()} == {
        ("E1", "2024-11-05T00:00:00Z", 2, 2, True), ("E1", "2024-11-04T00:00:00Z", 2, 1, False), (None, None, 3, 2, True)}


def test_redelivered_files_are_verified_exactly(spark):
    r1, r2, r3 = (json.dumps(r) for r in EDGE_RECORDS[:3])
    rows = [("a", 1, T1, r1), ("a", 2, T1, r2), ("a", 3, T1, r2), ("b", 1, T1, r2), ("b", 2, T1, r1),
            ("c", 1, T1, r1), ("c", 2, T1, r3), ("d", 1, T1, r1)]
    out = Q.redelivered_files(rows_df(spark, rows)).collect()
    assert [(r.file_a, r.file_b, r.n_records) for r in out] == [("a", "b", 2)]


def test_name_variants_and_record_counts(spark):
    recs = [record("E1", "2024-11-05", "x", "Music", "2024-12-01", "onsale", "Rock", "Indie",
                   venue=("North  Hall", 1, 1), performers=[("Aurora ", 1)]),
            record("E2", "2024-11-05", "x", "Music", "2024-12-01", "onsale", "Rock", "Indie",
                   venue=("north hall", 1, 1), performers=[("Aurora", 1)])]
    out = Q.name_variants(R.line_records(rows_df(spark, [("f", i, T1, r) for i, r in enumerate(recs)]))).collect()
    got = sorted((r.kind, r.normalized, tuple(r.variants)) for r in out)
    assert got == [("performer", "aurora", ("Aurora", "Aurora ")), ("venue", "north hall", ("North  Hall", "north hall"))]
    arrays = spark.createDataFrame([("arr.json", json.dumps(EDGE_RECORDS[:2]), T1), ("e.json", "[]", T1)],
                                   "filename string, raw_data string, loaded_at timestamp_ntz")
    counts = Q.record_counts(R.bronze(rows_df(spark, [("f", 1, T1, recs[0])]), arrays)).collect()
    assert sorted(tuple(r) for r in counts) == [("arr.json", 2), ("e.json", 0), ("f", 1)]


def test_quarantine_split_is_complete(spark):
    recs = R.line_records(rows_df(spark, [("f", i, T1, r) for i, r in enumerate(EDGE_RECORDS)]))
    valid, bad = Q.split_valid(recs)
    assert valid.count() + bad.count() == 7
    reasons = {r.source_file + str(r.line_no): r.reasons for r in bad.collect()}
    assert reasons == {"f4": ["event_name_null", "event_date_null", "venue_name_null"]}


def test_approximate_distinct_and_quantiles(spark):
    rnd = random.Random(3)
    names = [f"Performer {i}" for i in range(3000)]
    recs = []
    for i in range(400):
        picks = rnd.sample(names, 12)
        recs.append(record(f"E{i}", "2024-11-05" if i % 2 else "2024-11-06", "x", "Music", "2024-12-01", "onsale",
                           "Rock" if i % 3 else None, "Indie", price=(rnd.randint(1, 500), 900, "USD"),
                           performers=[(p, 1) for p in picks]))
    recs.append(record("Z", "2024-11-07", "x", "Music", "2024-12-01", "onsale", "Rock", "Indie"))
    snaps = S.snapshot_rows(R.line_records(rows_df(spark, [("f", i, T1, r) for i, r in enumerate(recs)])))
    exact = {}
    for r in recs:
        day = r["event_information"]["date_event_pull"][:10]
        exact.setdefault(day, set()).update(p["name"].lower() for p in r["artist_performer_details"])
    for row in L.approx_performers_per_pull(snaps).collect():
        truth = len(exact[str(row.pull_date)])
        assert abs(row.approx_performers - truth) <= 0.05 * truth
        assert (row.approx_performers == 0) == (truth == 0)
    prices = {}
    for r in recs:
        if r["ticket_sales"]:
            prices.setdefault(r["event_information"]["genre"], []).append(float(r["ticket_sales"]["price_range"]["min"]))
    for row in L.approx_price_quantiles(snaps).collect():
        vals = sorted(prices[row.genre])
        assert row.n == len(vals)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(vals))
            tol = max(1, int(0.01 * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
