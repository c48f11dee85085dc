"""Storage helpers for persistent and intermediate Parquet tables on any file system Spark supports.

Intermediate tables are written under ``spark.checkpoint.dir``. Because they are on shared storage, they survive
executor loss and every scan returns the same rows.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NOTE = "_NOTE.json"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way in a catalog or on another machine."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mark_committed(
    spark: SparkSession, folder: str, metadata: dict | None = None
) -> None:
    """Write a folder's commit marker and optional metadata. A resumed job rewrites folders without the marker."""
    if metadata is not None:
        file_system, metadata_path = _resolve_hadoop_path(
            spark, f"{folder}/{_COMMIT_NOTE}"
        )
        with closing(file_system.create(metadata_path)) as stream:
            stream.write(json.dumps(metadata).encode())
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/{_COMMIT_MARKER}")
    file_system.create(marker_path).close()


def read_commit_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the metadata written when a folder was committed."""
    file_system, metadata_path = _resolve_hadoop_path(spark, f"{folder}/{_COMMIT_NOTE}")
    with closing(file_system.open(metadata_path)) as stream:
        return json.loads(stream.readAllBytes())


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the commit marker written by :func:`mark_committed`."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed folders directly under ``parent``."""
    escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escaped_parent}/*/{_COMMIT_MARKER}"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    )


class OwnedFolders:
    """Tracks the folders a writer created in this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def add(self, folder: str) -> None:
        """Track a folder that the writer has just created."""
        self._made.add(folder)

    def remove(self, paths: Iterable[str]) -> None:
        """Delete the tracked folders in ``paths``, ignoring untracked ones."""
        for path in paths:
            if path in self._made:
                file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
                file_system.delete(hadoop_path, True)
                self._made.discard(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordersight-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named scratch folder on shared storage.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    name = f"ordersight-{uuid.uuid4().hex}"
    if scope_folder := _scope_folder.get():
        return f"{scope_folder}/{name}"
    folder = f"{_shared_folder(spark)}/{name}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Write any results before leaving the block."""
    scope_folder = create_scratch_folder(spark)
    token = _scope_folder.set(scope_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = _resolve_hadoop_path(spark, scope_folder)
        file_system.delete(hadoop_path, True)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing table, and read it back."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as an intermediate table so that it is computed only once.

    Unlike a cache or a checkpoint, Parquet allows column pruning on later scans, answers counts from the file
    footers, and gives the optimizer accurate size statistics for choosing join strategies.
    """
    return write_table(frame, f"{create_scratch_folder(frame.sparkSession)}/rows")


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a stored table, this is the total file size."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint to shared storage to truncate lineage, preserving partitions and the row order within them."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
