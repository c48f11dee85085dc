"""Idempotent upserts on plain Parquet, with a cost proportional to the number of affected keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.sources.marketplace import MissingInputError
from ordersight.sources.sorted_tables import KeyFilter, SortedTable, bucket_count
from ordersight.sources.storage import (
    OwnedFolders,
    read_commit_metadata,
    list_committed_folders,
    estimate_size_bytes,
)

# Within a version, these folder suffixes sort in write order.
_CHANGES = "changes"
_COMPACTED = "compacted"
_SNAPSHOT = "snapshot"


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus versioned folders of later changes.

    Each folder is a sorted table (see :mod:`ordersight.sources.sorted_tables`) bucketed like the snapshot. An upsert
    writes only the changed rows. Once ``max_folders`` is exceeded, the latest folders are compacted, along with each
    preceding folder no larger than their running total, so the snapshot is rewritten only when changes reach its size.

    A version is visible and immutable once its folder is committed, so interrupted or repeated writes are safe. The
    ``keep_versions`` versions before the latest stay readable. Folders that no retained version needs are deleted if
    this instance wrote them; :meth:`superseded` lists those left by earlier runs. Use one writer at a time.

    ``insert_only`` declares the table append-only. Reads then skip deduplication across versions, and a key may
    have multiple rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        *,
        max_folders: int = 8,
        keep_versions: int = 4,
        insert_only: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.max_folders = max_folders
        self.keep_versions = keep_versions
        self.insert_only = insert_only
        self._notes: dict[str, dict] = {}
        self._opened: dict[str, SortedTable] = {}
        self._written = OwnedFolders(spark)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return max(map(_parse_version, self._folders()), default=None)

    def read(
        self, version: int | None = None, keys: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to ``keys``."""
        return self._merged(self._live_folders(version), keys)

    def begin(self, df: DataFrame, like: DataFrame | None = None) -> None:
        """Write ``df`` as version 0 if the table is new. The bucket count is derived from ``like``, or defaults to 1."""
        if self.latest_version() is None:
            self.replace(df, n_buckets=1 if like is None else bucket_count(like))

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        n_buckets: int = 1,
        *,
        pre_partitioned: bool = False,
    ) -> None:
        """Overwrite the table with ``df`` as the given or next version.

        Set ``pre_partitioned`` if ``df`` is already partitioned by the key into ``n_buckets`` partitions.
        """
        self._commit(
            df,
            self._next_version() if version is None else version,
            _SNAPSHOT,
            0,
            n_buckets,
            pre_partitioned,
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key, as the given or next version."""
        version = self._next_version() if version is None else version
        n_buckets = self._notes[self._live_folders(version)[0]]["n_buckets"]
        self._commit(df, version, _CHANGES, version, n_buckets)
        if len(live_folders := self._live_folders(version)) > self.max_folders:
            sizes = [
                estimate_size_bytes(self._open(folder).rows) for folder in live_folders
            ]
            start = len(live_folders) - 2
            while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
                start -= 1
            kind = _COMPACTED if start else _SNAPSHOT
            start_version = self._notes[live_folders[start]]["since"]
            self._commit(
                self._merged(live_folders[start:]),
                version,
                kind,
                start_version,
                n_buckets,
            )

    def superseded(self) -> list[str]:
        """Return the paths of folders that no retained version needs."""
        min_version = (self.latest_version() or 0) - self.keep_versions
        candidates = [
            folder for folder in self._notes if _parse_version(folder) <= min_version
        ]
        retained = self._live_folders(min_version) if candidates else []
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in retained
        ]

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _folders(self) -> list[str]:
        """List the committed folders, oldest first. Their commit metadata and file listings are cached."""
        folders = list_committed_folders(self.spark, self.path)
        for folder in self._notes.keys() - folders:
            del self._notes[folder]
            self._opened.pop(folder, None)
        for folder in folders:
            self._notes[folder] = self._notes.get(folder) or read_commit_metadata(
                self.spark, f"{self.path}/{folder}"
            )
            if "since" not in self._notes[folder]:
                raise MissingInputError(
                    f"Missing input: {self.path} has an older layout; build it in a new folder"
                )
        return folders

    def _live_folders(self, version: int | None) -> list[str]:
        """Return the latest snapshot as of ``version``, then the folders covering each later version exactly once."""
        folders, live_folders = self._folders(), []
        if (
            version is not None
            and folders
            and version < _parse_version(folders[-1]) - self.keep_versions
        ):
            raise MissingInputError(
                f"Missing input: version {version} of {self.path} has expired"
            )
        for folder in reversed(folders):
            if version is None or _parse_version(folder) <= version:
                live_folders.insert(0, folder)
                version = self._notes[folder]["since"] - 1
        if not live_folders or not live_folders[0].endswith(_SNAPSHOT):
            raise MissingInputError(
                f"Missing input: no table has been stored at {self.path}"
            )
        return live_folders

    def _commit(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        start_version: int,
        n_buckets: int,
        pre_partitioned: bool = False,
    ) -> None:
        if (folder := f"{version:010d}-{kind}") not in self._folders():
            SortedTable.write(
                df,
                f"{self.path}/{folder}",
                self.key,
                n_buckets,
                dealt=pre_partitioned,
                since=start_version,
            )
            self._written.add(f"{self.path}/{folder}")
            self._written.remove(self.superseded())

    def _open(self, folder: str) -> SortedTable:
        if folder not in self._opened:
            self._opened[folder] = SortedTable(self.spark, f"{self.path}/{folder}")
        return self._opened[folder]

    def _merged(self, folders: list[str], keys: KeyFilter | None = None) -> DataFrame:
        """Merge the versions in ``folders``. They share the same bucketing, so no shuffle is needed."""
        version_dfs = [
            table.read(keys) if keys else table.rows
            for table in map(self._open, folders)
        ]
        if self.insert_only or len(version_dfs) == 1:
            return reduce(DataFrame.unionByName, version_dfs)
        # Spark only recognizes union inputs as co-partitioned if their keys have the same qualifier.
        renamed_dfs = [
            df.withColumnRenamed(self.key, "_key") for df in reversed(version_dfs)
        ]
        union_df = reduce(
            DataFrame.unionByName,
            [df.withColumn("_age", F.lit(age)) for age, df in enumerate(renamed_dfs)],
        )
        recency_rank = F.row_number().over(Window.partitionBy("_key").orderBy("_age"))
        latest_df = union_df.withColumn("_age", recency_rank).where("_age = 1")
        return latest_df.withColumnRenamed("_key", self.key).select(
            *version_dfs[0].columns
        )


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
