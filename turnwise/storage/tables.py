"""Versioned Parquet tables that reruns and streaming queries can update safely."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from turnwise.operators.skew import Lookup
from turnwise.session import run_concurrently
from turnwise.storage.folders import Folder, Location

# Compact a table after this many upserts so that streaming writes do not keep degrading read performance.
UPSERTS_PER_COMPACTION = 200

_COMMIT_MARKER = "_table.json"
_VERSION_COLUMN = "table_version"


class _Version(NamedTuple):
    uri: str
    key: list[str]
    schema: dict


class StoredTable:
    """A single-writer table stored as versioned Parquet directories (``table_version=1`` and so on).

    Each write adds a version and commits it with a marker file. Readers ignore uncommitted versions, so a
    failed job leaves the table unchanged, and a job can read the table that it is about to modify.
    Nothing is deleted: versions older than the last ``replace`` are left to your retention policy.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self.folder = Folder.at(spark, location)

    def exists(self) -> bool:
        return bool(self._current_versions())

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. Compression defaults to the session's codec."""
        self._write(rows, key=[], partition_by=partition_by, compression=compression)
        return self.read()

    def upsert(
        self, rows: DataFrame, key: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Insert ``rows``, replacing all existing rows with the same key. This operation is idempotent.

        Existing rows whose key appears in ``scope`` are deleted even if ``rows`` has no replacement.
        Only the changes are written, apart from a periodic ``compact``.
        """
        n_versions = len(self._current_versions())
        if not n_versions:
            self._write(rows, key=[])
            return
        changes_df = rows.withColumn("_is_row", lit(True))
        if scope is not None:
            changes_df = changes_df.unionByName(
                scope.select(*key).distinct(), allowMissingColumns=True
            )
        self._write(changes_df, key)
        if n_versions >= UPSERTS_PER_COMPACTION:
            self.compact()

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        versions = self._current_versions()
        if not versions:
            raise FileNotFoundError(f"No table at {self.folder.uri}")
        *upserts, base = versions
        base_df = self.spark.read.schema(StructType.fromJson(base.schema)).parquet(
            base.uri
        )
        return (
            self._updated(base_df, [upsert.uri for upsert in upserts], upserts[0].key)
            if upserts
            else base_df
        )

    def compact(self) -> None:
        """Merge the upserts into a new base version so that reads are a plain scan again."""
        self.replace(self.read())

    def _current_versions(self) -> list[_Version]:
        """Return the committed versions, newest first, ending with the latest base version."""
        versions = []
        for _, folder in self.folder.numbered(f"{_VERSION_COLUMN}="):
            if marker := folder.read_json(_COMMIT_MARKER):
                versions.append(_Version(folder.uri, **marker))
                if not marker["key"]:
                    break
        return versions

    def _write(
        self,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        next_version = (
            max(
                (version for version, _ in self.folder.numbered(f"{_VERSION_COLUMN}=")),
                default=0,
            )
            + 1
        )
        version_folder = self.folder / f"{_VERSION_COLUMN}={next_version}"
        rows.write.parquet(
            version_folder.uri,
            partitionBy=list(partition_by) or None,
            compression=compression,
        )
        version_folder.write_json(
            _COMMIT_MARKER, {"key": list(key), "schema": rows.schema.jsonValue()}
        )

    def _updated(
        self, base_df: DataFrame, upsert_uris: list[str], key: list[str]
    ) -> DataFrame:
        """Return the rows from each key's latest version. Keys may be skewed, e.g. by a continuous recording."""
        schema = (
            StructType(list(base_df.schema))
            .add("_is_row", "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        updates = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.uri)
            .parquet(*upsert_uris)
        )
        versions = updates.groupBy(*key).agg(F.max(_VERSION_COLUMN).alias("_newest"))
        # Estimate the lookup's size without materializing it, so polling the table leaves no temporary data.
        latest = Lookup(
            versions,
            key,
            versions.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
            or 0,
        )
        rows = base_df.withColumn(_VERSION_COLUMN, lit(0)).unionByName(
            updates.filter("_is_row").drop("_is_row")
        )
        scalar_cols = ", ".join(
            name
            for name, dtype in base_df.dtypes
            if dtype != "binary" and "<" not in dtype
        )
        return (
            latest.attach(rows, scalar_cols, "left")
            .filter(f"{_VERSION_COLUMN} = coalesce(_newest, 0)")
            .select(*base_df.columns)
        )


@dataclass(frozen=True)
class Output:
    """The output folder for a job's tables."""

    spark: SparkSession
    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Self:
        folder = Folder.at(spark, location)
        if folder.is_file():
            raise NotADirectoryError(f"The output folder {folder.uri} is a file")
        return cls(spark, folder)

    def claim(self, overwrite: bool) -> Self:
        """Check that the folder is empty or missing, unless ``overwrite`` is set."""
        if not overwrite and self.folder.entries():
            raise FileExistsError(
                f"{self.folder.uri} already holds output; set overwrite to replace it"
            )
        return self

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.folder / name)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        return run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, rows) for name, rows in tables.items()),
        )
