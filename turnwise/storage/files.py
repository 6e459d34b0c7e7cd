"""Standalone files written by the executors, for users and tools that cannot read a table."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.operators.frames import limit_arrow_batch_size
from turnwise.storage.folders import Folder

# Paths come from the data, so escape these segments to prevent path traversal outside the output directory.
_UNSAFE_PART_ESCAPES = {"": "%2F", ".": "%2E", "..": "%2E%2E"}

# Concurrent writes per task, to hide the latency of remote storage.
_MAX_CONCURRENT_REMOTE_WRITES = 16


def write_files(
    df: DataFrame, output_dir: Folder, path_col: str, content_col: str = "content"
) -> DataFrame:
    """Write each row's ``content_col`` to the relative path in ``path_col`` under ``output_dir``.

    Returns the rows with sanitized paths and without the content column. Writes are lazy: they run when the
    result is computed, typically when it is saved as the file index. Task retries are idempotent, writing the
    same bytes to the same paths. No file is written for a row without a path.
    """
    root = output_dir.for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_REMOTE_WRITES) as pool:
            map_fn = map if root.is_mounted else pool.map
            for batch in batches:
                paths = [
                    raw_path and _sanitize_relative_path(raw_path)
                    for raw_path in batch[path_col].to_pylist()
                ]
                content_by_path = {
                    path: data.as_buffer()
                    for path, data in zip(paths, batch[content_col])
                    if path
                }
                parent_dirs = {path.rpartition("/")[0] for path in content_by_path}
                list(map_fn(Folder.create, (root / parent for parent in parent_dirs)))
                list(
                    map_fn(root.write_bytes, content_by_path, content_by_path.values())
                )
                output_batch = batch.set_column(
                    batch.schema.get_field_index(path_col),
                    path_col,
                    pa.array(paths, pa.string()),
                )
                yield output_batch.drop_columns([content_col])

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(write_partition, df.drop(content_col).schema)


def _sanitize_relative_path(path: str) -> str:
    return "/".join(
        _UNSAFE_PART_ESCAPES.get(part, part)
        for part in path.replace("\0", "%00").split("/")
    )
