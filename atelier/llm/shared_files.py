"""Files that tasks write to and read from a folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.sources.bronze import work_dir


#: Bytes of files that one task reads.
TASK_BYTES = 32 << 20


def dealt_by_bytes(index: DataFrame) -> DataFrame:
    """Rows of an index (``file``, ``offset``, ``length``) in file order, in parts that name about as many bytes.

    The index is tiny beside what it names, so its own size can't say how many
    tasks the reads need.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    parts = index.repartitionByRange(max(1, -(-total // TASK_BYTES)), "file", "offset")
    return parts.sortWithinPartitions("file", "offset")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own under the session's shared folder."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def open_new(folder: str, suffix: str):
    """A new file in ``folder``: its address and an output stream.

    The name begins with the task's partition and ends with a random part, so a
    repeated task writes a file of its own. Only files named in the index that
    the successful tasks return are ever read.
    """
    context = TaskContext.get()
    name = f"part-{context.partitionId() if context else 0:06d}-{uuid.uuid4().hex[:12]}{suffix}"
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_at(address: str):
    """An existing file, open for reads at any offset."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)


def open_stream(address: str):
    """An existing file, open for one read from start to end."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_stream(path, compression=None, buffer_size=1 << 20)
