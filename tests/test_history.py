import gzip
import json
from datetime import date, datetime
from glob import glob

import pytest

from marquee.plans import history as H
from marquee.sources.tables import read_input

T1, T2 = datetime(2024, 11, 6), datetime(2024, 11, 7)


def _canonical(value):
    """A record's text by value: 1, 1.0 and 1e0 are one number."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_canonical(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_canonical, value)) + "]"
    return repr(float(value)) if isinstance(value, (int, float)) and not isinstance(value, bool) else json.dumps(value)


def _brute(lines, arrays):
    """One archived record of each set of copies, by plain loops over ``(file, place, time, text)`` and ``(file, text, time)``."""
    files, first = {f: [0, 0] for f, *_ in [*lines, *arrays]}, {}
    records = [(f, k, t, json.loads(r)) for f, k, t, r in lines]
    records += [(f, k, t, r) for f, text, t in arrays for k, r in enumerate(json.loads(text))]
    for f, k, t, r in records:
        files[f][0] += 1
        key = _canonical(r)
        first[key] = min(first.get(key, (t, f, k)), (t, f, k))
    for _, f, _ in first.values():
        files[f][1] += 1
    return sorted((f, a, b) for f, (a, b) in files.items())


def test_archive_holds_every_record_once(spark, data_dir, scratch):
    for sf in ("sf0.001", "odd"):
        lines, arrays = (read_input(spark, f"{data_dir}/{sf}", t) for t in ("landing_lines", "landing_arrays"))
        want = _brute([(r.source_file, r.line_no, r.loaded_at, r.raw_record) for r in lines.collect()],
                      [(r.filename, r.raw_data, r.loaded_at) for r in arrays.collect()])
        assert sorted(tuple(r) for r in H.archive_landing(lines, arrays, f"{scratch}/{sf}").collect()) == want


def test_copies_in_other_words(spark, scratch):
    rows = [("a/part-0.jsonl", 1, T1, '{"n": 100, "t": "é 1.0,", "x": null}'), ("b/part-0.jsonl", 1, T2, '{"x":null,"t":"\\u00e9 1.0,","n":1e2}'),
            ("b/part-0.jsonl", 2, T2, '{"n": 100.0, "t": "é 1.0,"}'), ("b/part-0.jsonl", 3, T2, '{"n": 100, "t": "é 1,", "x": null}')]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, loaded_at timestamp_ntz, raw_record string")
    arrays = spark.createDataFrame([("e.json", "[]", T1)], "filename string, raw_data string, loaded_at timestamp_ntz")
    got = sorted(tuple(r) for r in H.archive_landing(lines, arrays, scratch).collect())
    assert got == [("a/part-0.jsonl", 1, 1), ("b/part-0.jsonl", 3, 2), ("e.json", 0, 0)]
    stored = [json.loads(x) for f in glob(f"{scratch}/version=*/*.gz") for x in gzip.open(f, "rt", encoding="utf-8")]
    assert {"source_file": "a/part-0.jsonl", "loaded_at": "2024-11-06T00:00:00.000",
            "record": {"n": 100, "t": "é 1.0,", "x": None}} in stored and len(stored) == 3


def test_versions_can_be_read_until_they_expire(spark, scratch):
    fact = spark.range(2)
    for month in (1, 2, 3):
        H.store_fact_version(fact.limit(month), scratch, date(2025, month, 1), keep=2)
    H.store_fact_version(fact.limit(0), scratch, date(2025, 3, 1), keep=2)  # the day is run again
    assert H.fact_as_of(spark, scratch, date(2025, 2, 1)).count() == 2
    assert H.fact_as_of(spark, scratch, date(2025, 3, 1)).count() == 0
    with pytest.raises(FileNotFoundError):
        H.fact_as_of(spark, scratch, date(2025, 1, 1))
    assert len(glob(f"{scratch}/gold/fact_versions/version=*")) == 2
