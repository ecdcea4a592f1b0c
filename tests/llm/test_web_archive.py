import base64
import hashlib
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from marquee.llm import web_archive as wa


def test_archives_read_back_as_written(spark, scratch):
    # Made-up pages: shared and empty payloads, text that looks like a record, odd addresses.
    pages = [(1, "http://www.b.org/x?q=1", "<p>é</p>"), (2, "https://a.com", None), (3, "http://a.com:8080/z", ""),
             (4, None, "<p>é</p>"), (5, "no host", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (6, "http://a.com/\r\nX: y", "<p>é</p>"),
             (7, "http://[bad", "only one"), (8, "http://é.fr/ü", "x" * 100_000)]
    docs = spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, sha1 string")
    found = wa.archive(docs.repartition(3), f"{scratch}/w").collect()
    got = {r.page_id: r for r in found}
    assert len(found) == len(pages)
    last = {h or "": i for i, _, h in pages}
    for i, url, html in pages:
        data = (html or "").encode()
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last[html or ""] == i else ("revisit", last[html or ""]))
    assert [wa.order(tuple(r)) for r in found] == sorted(wa.order(tuple(r)) for r in found)


def test_repeated_rows_null_ids_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, "u", "x"), (None, "u", "y"), (None, "u", "y")],
                                 "page_id long, url string, html string")
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in wa.archive(docs, f"{scratch}/a").collect())
    assert got == [(0, "response", 0), (0, "response", 0), (0, "revisit", 1), (1, "response", 0), (1, "response", 0)]
    assert wa.archive(docs.limit(0), f"{scratch}/b").collect() == []


def test_archives_are_bounded_by_bytes(spark, scratch):
    pages = spark.range(150, numPartitions=1).select(
        F.col("id").alias("page_id"), F.lit("http://a.com").alias("url"),
        F.concat("id", F.repeat(F.lit("x"), 1 << 20)).alias("html"))
    found = wa.archive(pages, f"{scratch}/w").groupBy("archive").agg(F.sum("payload_bytes").alias("n")).collect()
    assert len(found) == 3 and all(r.n <= wa.ARCHIVE_BYTES for r in found)


def test_captures_of_several_crawls_follow_in_time(spark, scratch):
    pages = spark.createDataFrame([(1, "http://b.org", "x"), (2, "http://a.com", "y")], "page_id long, url string, html string")
    for year in (2024, 2022, 2023):
        wa.write_archives(pages, f"{scratch}/w/{year}", datetime(year, 1, 1, tzinfo=timezone.utc))
    found = [(r.url_key, r.captured_at[:4]) for r in wa.capture_index(spark, f"{scratch}/w", 6).collect()]
    assert found == [(key, year) for key in ("com,a)/", "org,b)/") for year in ("2022", "2023", "2024")]


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for k in range(1, 12):
        runs = [sorted([(rng.randrange(9), 0, "", "", None, str(rng.randrange(5)), "t") for _ in range(rng.randint(1, 9))],
                       key=wa.order) for _ in range(k)]
        assert [wa.order(e) for e in wa.merge(runs)] == sorted(wa.order(e) for r in runs for e in r)


def test_url_keys():
    assert wa.url_key("https://www.Shop.example.com:443/a?b") == "com,example,shop)/a?b"
    assert wa.url_key("http://x.org:81") == "org,x:81)/"
