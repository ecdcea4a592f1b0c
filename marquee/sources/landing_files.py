"""Landing files on storage: JSON Lines written by the extract job, arrays from exports.

Landing records are written as JSON Lines with null fields kept and text left
unescaped (UTF-8). Reading back uses the declared record schema, never
inference, and fails on a malformed line instead of nulling it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.dimensions import ntz_literal
from marquee.sources import schemas

LAYOUTS = ("lines", "array")


def write_landing(records: DataFrame, path: str) -> None:
    """Replace the landing dataset at ``path`` with ``records`` (one JSON object per line)."""
    (records.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("compression", "none").json(path))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing records as typed structs, read with the declared schema."""
    return spark.read.schema(schemas.LANDING_RECORD).option("mode", "FAILFAST").json(path)


def load_raw(spark: SparkSession, path: str, layout: str, loaded_at: datetime) -> DataFrame:
    """Raw landing files as bronze rows ``(raw_data variant, filename, loaded_at)``.

    ``layout`` is ``lines`` (one value per line; splittable) or ``array`` (one
    value per file; parsed by one task per file). ``filename`` is the whole path, so
    files of one name in several folders stay apart. Gzip files are read transparently. A missing path or malformed JSON fails the read.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    reader = (spark.read.option("singleVariantColumn", "raw_data").option("mode", "FAILFAST")
              .option("multiLine", "true" if layout == "array" else "false"))
    df = reader.json(path)
    return df.select("raw_data", F.col("_metadata.file_path").alias("filename"),
                     ntz_literal(loaded_at).alias("loaded_at"))
