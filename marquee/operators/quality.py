"""Data-quality audits of landing data and silver tables. Audits report; they never remove rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.functions.text import normalize_name
from marquee.operators import records as R

# Declared not-null rules: (rule name, silver column, section it belongs to).
NOT_NULL_RULES = [
    ("event_name_null", "event_name", f"{R.EV}.name"),
    ("event_date_null", "event_date", f"{R.EV}.dates"),
    ("venue_name_null", "venue_name", f"{R.VE}.name"),
]
_RULE_TYPES = {"event_name": "string", "event_date": "date", "venue_name": "string"}


def rule_columns(rec: str = "rec") -> list[Column]:
    """The columns the not-null rules check, read from the record variant."""
    return [J.get(rec, path, _RULE_TYPES[col]).alias(col) for _, col, path in NOT_NULL_RULES]


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, failures)``: null count of each column, zeros included, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], columns, "column_name", "failures")


def not_null_counts(checked: DataFrame) -> DataFrame:
    """Failures of every declared rule over rows carrying all rule columns."""
    return null_counts(checked, [col for _, col, _ in NOT_NULL_RULES])


def failed_rules(checked: DataFrame) -> Column:
    """The failed rule names of a row, in rule order."""
    flags = F.array(*[F.when(F.col(col).isNull(), F.lit(rule)) for rule, col, _ in NOT_NULL_RULES])
    return F.filter(flags, lambda x: x.isNotNull())


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid, quarantined); quarantined rows carry their ``reasons``."""
    checked = records.select("*", *rule_columns())
    tagged = checked.withColumn("reasons", failed_rules(checked))
    valid = tagged.where(F.size("reasons") == 0).drop("reasons", *[c for _, c, _ in NOT_NULL_RULES])
    bad = tagged.where(F.size("reasons") > 0)
    return valid, bad


def duplicate_records(lines_rec: DataFrame) -> DataFrame:
    """Event snapshots delivered more than once, grouped by the text of id and pull date.

    Two combinable aggregations (per file, then per key) instead of distinct
    aggregates; ``identical`` compares the smallest and largest SHA-256 digest of
    the raw texts, which never leave the scan.
    """
    keyed = lines_rec.select(*R.event_key_text(), "source_file", F.unhex(F.sha2("raw_record", 256)).alias("digest"))
    per_file = keyed.groupBy("key_id", "key_pull", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("digest").alias("lo"), F.max("digest").alias("hi"))
    per_key = per_file.groupBy("key_id", "key_pull").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return (per_key.where(F.col("n_rows") >= 2)
            .select(F.col("key_id").alias("id_event"), F.col("key_pull").alias("date_event_pull"),
                    F.col("n_rows").cast("bigint"), "n_files", (F.col("lo") == F.col("hi")).alias("identical")))


def slot_overflow(lines_rec: DataFrame) -> DataFrame:
    """Records whose performers from the third on are dropped by the two-slot silver table."""
    return (lines_rec.select("source_file", "line_no", *R.event_key_text(), R.performer_names().alias("names"))
            .where(F.size("names") >= 3)
            .select("source_file", "line_no", F.col("key_id").alias("id_event"),
                    F.col("key_pull").alias("date_event_pull"),
                    F.size("names").cast("int").alias("n_performers"),
                    F.slice("names", 3, F.size("names") - 2).alias("dropped_names")))


def late_arrivals(lines_rec: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per pull date: rows, rows loaded later than ``late_hours`` after the pull, largest lag."""
    pull = J.get("rec", f"{R.EV}.date_event_pull", "timestamp_ntz")
    lag = F.timestamp_diff("MICROSECOND", pull, F.col("loaded_at")) / F.lit(3_600_000_000.0)
    return (lines_rec.select(pull.alias("pull"), lag.alias("lag_hours"))
            .where(F.col("pull").isNotNull())
            .groupBy(F.to_date("pull").alias("pull_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("lag_hours") > late_hours).alias("n_late"),
                 F.max("lag_hours").alias("max_lag_hours")))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Pairs of files holding the same set of distinct records.

    Files are first bucketed by an order-independent fingerprint of their record
    set (size and XOR of two 64-bit hashes); only files sharing a fingerprint are
    paired, and each candidate pair is then verified by joining the SHA-256 digests
    of their records. Record texts never leave the scan.
    """
    recs = lines.select("source_file", F.unhex(F.sha2("raw_record", 256)).alias("digest")).distinct()
    hashed = recs.select("source_file", F.xxhash64("digest").alias("h1"), F.hash("digest").alias("h2"))
    prints = hashed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    first = lines.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
    a = prints.select(F.col("source_file").alias("file_a"), "n_records", "x1", "x2")
    b = prints.select(F.col("source_file").alias("file_b"), "n_records", "x1", "x2")
    cand = a.join(b, ["n_records", "x1", "x2"]).where(F.col("file_a") < F.col("file_b"))
    ra = recs.select(F.col("source_file").alias("file_a"), F.col("digest").alias("r"))
    rb = recs.select(F.col("source_file").alias("file_b"), F.col("digest").alias("r"))
    shared = (cand.select("file_a", "file_b").join(ra, "file_a").join(rb, ["file_b", "r"])
              .groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("n_shared")))
    exact = (cand.join(shared, ["file_a", "file_b"])
             .where(F.col("n_shared") == F.col("n_records")))
    fa = first.select(F.col("source_file").alias("file_a"), F.col("first_loaded").alias("first_loaded_a"))
    fb = first.select(F.col("source_file").alias("file_b"), F.col("first_loaded").alias("first_loaded_b"))
    return (exact.join(fa, "file_a").join(fb, "file_b")
            .select("file_a", "file_b", "n_records", "first_loaded_a", "first_loaded_b"))


def name_variants(lines_rec: DataFrame) -> DataFrame:
    """Venue and performer names whose spellings differ only in case or white space."""
    venue = lines_rec.select(F.lit("venue").alias("kind"), J.get("rec", f"{R.VE}.name", "string").alias("name"))
    perf = lines_rec.select(F.lit("performer").alias("kind"), F.explode(R.performer_names()).alias("name"))
    names = venue.unionByName(perf).where(F.col("name").isNotNull()).distinct()
    return (names.groupBy("kind", normalize_name("name").alias("normalized"))
            .agg(F.sort_array(F.collect_list("name")).alias("variants"))
            .withColumn("n_variants", F.size("variants").cast("int"))
            .where(F.col("n_variants") >= 2))


def record_counts(bronze_df: DataFrame) -> DataFrame:
    """Landing records per file: array length for array files, one per other value."""
    n = F.coalesce(F.array_size(J.array_at("raw_data", "$")), F.lit(1))
    return (bronze_df.groupBy(F.col("filename").alias("source_file"))
            .agg(F.sum(n).cast("bigint").alias("n_records")))
