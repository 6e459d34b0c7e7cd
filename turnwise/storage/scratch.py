"""Intermediate results, stored in a shared cluster directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from turnwise.storage.folders import Folder

_root_lock = threading.Lock()
_scoped_root: ContextVar[Folder | None] = ContextVar("passing_root", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, unused folder under ``spark.checkpoint.dir``."""
    return (
        _scoped_root.get() or Folder.at(spark, _shared_root(spark))
    ) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch data for a unit of work, such as a micro-batch, to a temporary directory deleted on exit."""
    temp_dir = scratch_folder(spark, "batch").create_disposable()
    token = _scoped_root.set(temp_dir)
    try:
        yield
    finally:
        _scoped_root.reset(token)
        temp_dir.dispose()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    _shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage like ``checkpoint``, but use Parquet for smaller files, size statistics and column pruning."""
    output_dir = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(output_dir.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir.uri)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _root_lock:
        checkpoint_dir = sc.getCheckpointDir()
        root = (
            spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_dir
            or _local_root(sc.master)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(root)
    return root


def _local_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="turnwise-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"
