"""Input tables and the layered warehouse (``<warehouse>/<layer>/<table>``).

Every layer table is stored as Parquet in folders ``version=<n>``. A refresh writes a
new version. An insert-only load adds a batch beside it, in ``added=<n>/batch=<m>``.
A table can also be kept by pull date, so that a load replaces single dates.

Nothing is written over. Readers see what was written completely, so a job that stops
halfway changes nothing for them and can be run again.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources import schemas


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root`` with its declared schema."""
    schema = schemas.INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(warehouse: str, layer: str, name: str) -> str:
    """Path of table ``name`` in ``layer`` of the warehouse."""
    return f"{warehouse.rstrip('/')}/{layer}/{name}"


def try_read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read the Parquet table at ``path``, or return None when the path does not exist."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def complete_versions(spark: SparkSession, path: str, kind: str = "version") -> list[str]:
    """Folders of all versions below ``path`` that were written completely, oldest first; ``path`` may be a pattern."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, or None."""
    return max(complete_versions(spark, path), default=None)


#: Folders of versions that this process wrote; no others are ever removed.
_written: set[str] = set()


def _new_folder(path: str, kind: str) -> str:
    return f"{path}/{kind}={time.time_ns()}"


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None, bucket_by: list[str] | None = None,
                  buckets: int | None = None, name: str | None = None, file_format: str = "parquet", **options: str) -> str:
    """Write ``df`` as the newest version of the table at ``path``; returns the version's folder.

    Versions may have a ``name``, such as a day, and are then ordered by it. Writing a name again
    adds an attempt, and the newest complete one counts.

    With ``bucket_by``, rows are dealt out to ``buckets`` files by these columns and sorted
    within them, so that tables stored alike join without a shuffle (:func:`read_bucketed`).
    """
    folder = _new_folder(path, "version") if name is None else f"{path}/version={name}.{time.time_ns()}"
    if bucket_by:
        folder += f".buckets={buckets}"
        table = f"written_{uuid.uuid4().hex}"  # Spark buckets tables of its catalog only
        (df.repartition(buckets, *bucket_by).write.format("parquet").bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
         .option("path", folder).saveAsTable(table))
        df.sparkSession.sql(f"DROP TABLE {table}")  # forgets the name; the files stay
    else:
        writer = df.write.format(file_format).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
    _written.add(_qualified(df.sparkSession, folder)[1])
    return folder


def _qualified(spark: SparkSession, folder: str):
    """The file system of a folder, and its path as listings name it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(path).toString()


def write_table(df: DataFrame, warehouse: str, layer: str, name: str,
                partition_by: list[str] | None = None) -> str:
    """Full refresh: replace table ``layer.name``; the layer folder is created if absent.

    The rows go to a new version folder. Readers take the newest version that was
    written completely, so a refresh that fails leaves the table as it was. Older
    versions stay until :func:`expire_versions`.
    """
    return write_version(df, table_path(warehouse, layer, name), partition_by)


def named_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each complete version by its name, oldest first; of several attempts the newest."""
    return {f.rpartition("/version=")[2].partition(".")[0]: f for f in complete_versions(spark, path)}


def expire_versions(spark: SparkSession, path: str, keep: int) -> list[str]:
    """Remove all but the newest ``keep`` complete versions of the table at ``path``, as far as this process wrote them.

    Returns the expired versions that other runs wrote. They stay where they are, for whoever
    owns the storage to remove. Versions that are being written, and those left incomplete, don't count.
    """
    if keep < 1:
        raise ValueError("the current version can't expire")
    left, kept = [], list(named_versions(spark, path).values())[-keep:]
    for folder in complete_versions(spark, path):
        if folder in kept:
            continue
        if folder in _written:
            _qualified(spark, folder)[0].delete(spark._jvm.org.apache.hadoop.fs.Path(folder), True)
            _written.discard(folder)
        else:
            left.append(folder)
    return left


def read_bucketed(spark: SparkSession, warehouse: str, layer: str, name: str, bucket_by: list[str]) -> DataFrame:
    """A table whose newest version was written with ``bucket_by``, for joins on these columns without a shuffle."""
    folder = current_version(spark, table_path(warehouse, layer, name))
    if folder is None or ".buckets=" not in folder:
        return read_table(spark, warehouse, layer, name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
    keys = ", ".join(f"`{c}`" for c in bucket_by)
    known = f"read_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {known} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
              f"INTO {folder.rpartition('=')[2]} BUCKETS LOCATION '{folder}'")
    df = spark.table(known)
    df.schema  # resolves the files before the name is forgotten
    spark.sql(f"DROP TABLE {known}")
    return df


def replace_dates(rows: DataFrame, dates: DataFrame, path: str) -> None:
    """Replace the rows of the pull dates in ``dates`` in the table at ``path``; other dates stay as they are.

    ``rows`` hold a ``pull_date``. They are written first, and then the list of dates that makes
    them visible: a date has the rows of the newest load that lists it.
    """
    # Rows of one date come together, so a date gets one file, or several even ones if it is large.
    version = write_version(rows.hint("rebalance", F.col("pull_date")), f"{path}/rows", ["pull_date"]).rpartition("=")[2]
    write_version(dates.select("pull_date", F.lit(int(version)).alias("version")), f"{path}/dates")


def read_dates(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table that :func:`replace_dates` keeps at ``path``, with its ``pull_date``; None before the first load.

    ``schema`` has the other columns; loads without a single row leave no file that would tell them.
    """
    loads = complete_versions(spark, f"{path}/dates")
    if not loads:
        return None
    newest = spark.read.schema("pull_date date, version long").parquet(*loads).groupBy("pull_date").agg(F.max("version").alias("version"))
    fields = [f for f in schema if f.name not in ("version", "pull_date")]
    full = StructType(fields).add("version", "long").add("pull_date", "date")
    rows = spark.read.option("basePath", f"{path}/rows").schema(full).parquet(*complete_versions(spark, f"{path}/rows"))
    # One row per calendar day, so the dates can travel; they prune the folders that are read.
    return rows.join(F.broadcast(newest), ["pull_date", "version"], "left_semi").drop("version")


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a SQL configuration for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


# Raw semi-structured values are always read back whole, so they are stored
# unshredded: shredding them into typed columns slows both the write and the read.
UNSHREDDED = ("spark.sql.variant.writeShredding.enabled", "false")


def append_table(df: DataFrame, warehouse: str, layer: str, name: str) -> None:
    """Insert-only load: add a batch of rows to the current version without touching its files.

    The batch becomes visible when it is complete. One that stops halfway is never read, so
    the load can be run again and adds every row once.
    """
    path = table_path(warehouse, layer, name)
    current = current_version(df.sparkSession, path)
    if current is None:
        write_table(df, warehouse, layer, name)
    else:
        df.write.parquet(_new_folder(_batches_of(path, current), "batch"))


def _batches_of(path: str, version: str) -> str:
    return f"{path}/added={version.rpartition('/version=')[2]}"


def try_read_table(spark: SparkSession, warehouse: str, layer: str, name: str,
                   schema: StructType | None = None) -> DataFrame | None:
    """Read a stored layer table with all batches added to it, or return None when it was never written.

    A table with folders for its partitions needs the ``schema``, since it may have no file.
    """
    path = table_path(warehouse, layer, name)
    current = current_version(spark, path)
    if current is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current, *complete_versions(spark, _batches_of(path, current), "batch"))


def read_table(spark: SparkSession, warehouse: str, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored layer table as :func:`try_read_table` does; one that was never written is an error."""
    df = try_read_table(spark, warehouse, layer, name, schema)
    if df is None:
        raise FileNotFoundError(f"no complete table at {table_path(warehouse, layer, name)}")
    return df


def read_or_empty(spark: SparkSession, warehouse: str, layer: str, name: str,
                  schema: StructType) -> DataFrame:
    """Read a layer table, or an empty typed table when it does not exist yet."""
    df = try_read_table(spark, warehouse, layer, name)
    return df if df is not None else spark.createDataFrame([], schema)
