"""Append-only log of complaint labels, stored as JSON Lines."""

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.schemas import SCHEMAS, ddl
from ordersight.sources.storage import (
    read_commit_metadata,
    list_committed_folders,
    is_committed,
    local_table,
    mark_committed,
    write_table,
)

_ENTRY_COLUMNS = list(SCHEMAS["label_log"])
_SCHEMA = ddl({**SCHEMAS["label_log"], "imported": "boolean"})


class LabelLog:
    """A log of records with ``log_seq``, ``order_id``, ``category_id`` and ``imported``. Use one writer at a time.

    Each append writes a numbered *segment* that is visible and immutable once committed. Appending to a single
    folder would be unsafe: Spark's next write there would also publish the files left behind by a killed write.

    Every ``compact_after`` segments, the latest record for each order is copied to a Parquet snapshot named after
    the number of segments it covers. From then on, only :meth:`history` reads those segments.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 8):
        self.spark = spark
        self.path = path
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the log has at least one committed segment."""
        return self.n_segments() > 0

    def n_segments(self) -> int:
        """Return the number of committed segments, which is also the next segment ID."""
        return self._uncovered().stop

    def read(self) -> DataFrame:
        """Read the latest record for each order, plus any records superseded since the last snapshot.

        The result is empty if the log does not exist.
        """
        uncompacted = self._uncovered()
        if not uncompacted.start:
            return self._records(uncompacted)
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(self._snapshot(uncompacted.start))
            .union(self._records(uncompacted))
        )

    def history(self) -> DataFrame:
        """Read every record ever appended."""
        return self._records(range(self.n_segments()))

    def begin(self, imported_entries: DataFrame) -> None:
        """Initialize the log with entries imported from an earlier log. No-op if the log already exists."""
        if not self.exists():
            self._add_segment(imported_entries, imported=True)

    def append(self, labels: DataFrame) -> None:
        """Append one record per label, with a ``log_seq`` above all existing records. The sequence may have gaps."""
        first_seq = self._last_seq() + 1
        self._add_segment(
            labels.withColumn("log_seq", F.monotonically_increasing_id() + first_seq),
            imported=False,
        )
        if len(self._uncovered()) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact all segments into a new snapshot. Safe to interrupt, since nothing is modified or deleted."""
        if uncompacted := self._uncovered():
            latest_df = (
                self.read()
                .groupBy("order_id")
                .agg(F.max(F.struct("*")).alias("record"))
                .select("record.*")
            )
            write_table(latest_df, self._snapshot(uncompacted.stop))
            mark_committed(
                self.spark,
                self._snapshot(uncompacted.stop),
                {"last_seq": self._last_seq()},
            )

    def _segment(self, segment_id: int) -> str:
        return f"{self.path}/{segment_id:06d}"

    def _snapshot(self, n_segments: int) -> str:
        return f"{self.path}/snapshots/{n_segments:06d}"

    def _uncovered(self) -> range:
        """Return the IDs of the segments committed after the latest snapshot."""
        first_id = max(
            map(int, list_committed_folders(self.spark, f"{self.path}/snapshots")),
            default=0,
        )
        committed_ids = takewhile(
            lambda segment_id: is_committed(self.spark, self._segment(segment_id)),
            count(first_id),
        )
        return range(first_id, first_id + len(list(committed_ids)))

    def _records(self, segment_ids: range) -> DataFrame:
        """Read the given segments, skipping blank lines and failing on malformed ones."""
        if not segment_ids:
            return local_table(self.spark, [], _SCHEMA)
        return self.spark.read.json(
            [*map(self._segment, segment_ids)], _SCHEMA, mode="FAILFAST"
        )

    def _last_seq(self) -> int:
        """Return the highest ``log_seq``. It increases across segments, so only the latest non-empty one is needed."""
        uncompacted = self._uncovered()
        for segment_id in reversed(uncompacted):
            if (
                max_seq := self._records(range(segment_id, segment_id + 1))
                .agg(F.max("log_seq"))
                .first()[0]
            ) is not None:
                return max_seq
        return (
            read_commit_metadata(self.spark, self._snapshot(uncompacted.start))[
                "last_seq"
            ]
            if uncompacted.start
            else 0
        )

    def _add_segment(self, entries: DataFrame, imported: bool) -> None:
        segment_path = self._segment(self.n_segments())
        entries.select(*_ENTRY_COLUMNS, F.lit(imported).alias("imported")).write.json(
            segment_path, mode="overwrite"
        )
        mark_committed(self.spark, segment_path)
