"""Find texts that are equal apart from white space, by sorting the corpus by content.

Rows are dealt out by ranges of their content, between splitters that Spark samples,
and each task sorts its range on disk. Equal texts then stand side by side, the one
that stays first, and comparing each text with its neighbour finds the groups. The order
is that of a text's first characters and then of a digest of all its bytes, which keeps
the splitters small and parts texts that only begin alike.

Copies are ordered by length and id, so a group of any size may cross several ranges.
Only the first and the last group of a task can go on in another one; these are joined
through a table with two rows a task at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import run_folder

#: White space, which doesn't count when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"
#: First characters that order texts before their digests do.
HEAD = 32

MARKED = "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, seat long"


def _settled(rows: pa.Table, starts: np.ndarray, first_seat: int | None) -> pa.RecordBatch:
    """Mark complete groups that begin at ``starts``; the first one gets seats if it may go on in another task."""
    sizes = np.diff(np.append(starts, rows.num_rows))
    first = np.repeat(starts, sizes)
    place = np.arange(rows.num_rows)
    seats = pa.nulls(rows.num_rows, pa.int64()) if first_seat is None else pa.array(first_seat + place, mask=first > 0)
    ids, digests = (rows.column(k).combine_chunks() for k in (0, 1))
    return pa.RecordBatch.from_arrays(
        [ids, digests, ids.take(pa.array(first)), pa.array(np.repeat(sizes, sizes)), pa.array(place == first), seats],
        names=[c.split()[0] for c in MARKED.split(", ")])


def mark_neighbours(batches: Iterator[pa.RecordBatch], task: int) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in sorted rows ``(doc_id, text_sha256, content)``.

    Holds the ids of the group at hand, never its texts.
    """
    held: list[pa.RecordBatch] = []
    last, seat = None, task << 40
    open_start = True  # the first group may have begun in the task before
    for batch in batches:
        if not batch.num_rows:
            continue
        content, rows = batch.column(2), batch.select([0, 1])
        new = np.ones(len(content), bool)
        new[1:] = pc.not_equal(content.slice(1), content.slice(0, len(content) - 1)).to_numpy(zero_copy_only=False)
        new[0] = content[0].as_py() != last
        last = content[-1].as_py()
        starts = np.flatnonzero(new)
        if len(starts) and (held or starts[-1]):
            before = sum(h.num_rows for h in held)
            done = pa.Table.from_batches([*held, rows.slice(0, starts[-1])])
            begun = np.union1d([0], starts[:-1] + before)
            yield _settled(done, begun, seat if open_start else None)
            seat, open_start, held = seat + done.num_rows, False, []
        held.append(rows.slice(starts[-1] if len(starts) else 0))
    if held:  # the last group may go on in the next task
        yield _settled(pa.Table.from_batches(held), np.array([0]), seat)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` of every row, dropped ones too.

    Of equal texts the one with the most characters stays, then the one with the smallest
    id. A null text is an empty one, and all texts without a character besides white space
    are equal. Of repeated rows with the same id one is kept; a row without an id stays
    only if no equal one has an id and as many characters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    content = docs.select("doc_id", F.char_length(text).alias("chars"), F.regexp_replace(text, IGNORED, "").alias("content"))
    keyed = content.select("doc_id", "chars", "content", F.sha2("content", 256).alias("text_sha256"),
                           F.substring("content", 1, HEAD).alias("head"))
    order = [F.col("head"), F.col("text_sha256"), F.col("chars").desc(), F.col("doc_id").asc_nulls_last()]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text_sha256", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return mark_neighbours(batches, TaskContext.get().partitionId())

    folder = run_folder(docs.sparkSession, "exact-duplicates")
    ordered.mapInArrow(run, MARKED).write.parquet(folder)
    marked = docs.sparkSession.read.schema(MARKED).parquet(folder)
    crossing = (marked.where("seat is not null").groupBy("text_sha256")
                .agg(F.min(F.struct("seat", "doc_id")).alias("first"), F.count(F.lit(1)).alias("n")))
    found = marked.join(F.broadcast(crossing), "text_sha256", "left")  # two rows a task at most
    crosses = F.col("n").isNotNull()
    return found.select(
        "doc_id", F.when(crosses, F.col("first.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", "group_size").alias("group_size"),
        F.when(crosses, F.col("seat") == F.col("first.seat")).otherwise(F.col("kept")).alias("kept"), "text_sha256")
