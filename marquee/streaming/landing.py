"""Landing lines as they arrive, flattened into the silver event table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import records as R
from marquee.sources import schemas


def start_silver_events(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from landing-line files in ``source`` to silver events in ``sink``.

    Each arriving row becomes one silver row (exact repeats included), with the
    same strict casts as the batch table. ``available_now`` processes what has
    arrived and stops; otherwise the query keeps running.
    """
    reader = spark.readStream.schema(schemas.LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = R.silver_events(R.line_records(reader.parquet(source)))
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)
