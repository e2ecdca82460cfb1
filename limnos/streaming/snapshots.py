"""A keyed table that ``foreachBatch`` keeps current, stored as a log of changes.

A streaming aggregation in update mode emits, per micro-batch, the keys whose running
aggregate changed, with their full current values. A batch writes just these rows, in a
folder named by its batch id; the newest row of a key is its current one. A restarted query
that replays a batch writes that batch's folder anew, and readers take the last complete one.

When the changes since the last base (at first, since the first batch) have outgrown it, the
current rows are written as a new base, which stands for all batches up to its id. A base is therefore paid for by as
many changes, and what is written grows with the changes, not with the table. No file is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.sources.tables import SUCCESS_MARKER, _fs

FOLDER = "log="
CHANGES, BASE = "changes", "base"

# Most files that a batch is written to, for each core.
FILES_PER_CORE = 2


def _complete(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """The last complete folder of each batch id, in the order of the ids."""
    fs, p = _fs(spark, path)
    found = []
    for status in fs.listStatus(p) if fs.exists(p) else []:
        name = status.getPath().getName()
        if name.startswith(FOLDER) and f"-{kind}-" in name:
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                written = fs.getFileStatus(marker).getModificationTime()
                found.append((int(name[len(FOLDER):].split("-")[0]), written, f"{path.rstrip('/')}/{name}"))
    return {number: folder for number, _, folder in sorted(found)}


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The newest base, if any, then the folders of the batches after it."""
    bases = _complete(spark, path, BASE)
    last = max(bases, default=-1)
    changes = [folder for number, folder in _complete(spark, path, CHANGES).items() if number > last]
    return ([bases[last]] if bases else []) + changes


def next_batch_id(spark: SparkSession, path: str) -> int:
    """The id after those of all complete batches."""
    return max(_complete(spark, path, CHANGES), default=-1) + 1


def _newest_rows(spark: SparkSession, path: str, folders: list[str], keys: Sequence[str]) -> DataFrame:
    # The folders' names come with the rows; they begin with the batch id and sort by it.
    rows = spark.read.option("basePath", path).parquet(*folders)
    columns = [c for c in rows.columns if f"{c}=" != FOLDER]
    newest = F.max(F.struct(FOLDER[:-1], *[c for c in columns if c not in keys])).alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*[c if c in keys else F.col(f"_newest.{c}").alias(c) for c in columns])


def _size(spark: SparkSession, folders: list[str]) -> int:
    sizes = []
    for folder in folders:
        fs, p = _fs(spark, folder)
        sizes.append(fs.getContentSummary(p).getLength())
    return sum(sizes)


def upsert_batch(
    updates: DataFrame, batch_id: int, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Write the changed rows of ``batch_id``, one for each changed key, and compact the log if it is due.

    ``partition_by`` names keys by which the files are laid out, so that readers can skip the others.
    """
    spark = updates.sparkSession

    def write(rows: DataFrame, kind: str) -> None:
        folder = f"{path.rstrip('/')}/{FOLDER}{batch_id:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        # A stream's tasks are as many as its state's partitions, and each would write a file, or one for each value.
        few = rows.hint("rebalance", *partition_by) if partition_by else rows.coalesce(FILES_PER_CORE * spark.sparkContext.defaultParallelism)
        few.write.partitionBy(*partition_by).parquet(folder)

    write(updates, CHANGES)
    folders = current_folders(spark, path)
    if len(folders) > 1 and _size(spark, folders[1:]) >= _size(spark, folders[:1]):
        write(_newest_rows(spark, path, folders, keys), BASE)


def read_snapshot(spark: SparkSession, path: str, empty: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current rows, or ``empty`` (a frame of the same schema) before the first batch."""
    folders = current_folders(spark, path)
    return _newest_rows(spark, path, folders, keys) if folders else empty
