"""Helpers for reading source tables as streams and running a handler on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersight.sources.marketplace import MissingInputError
from ordersight.sources.schemas import SCHEMAS, STRING_TIMESTAMP_COLUMNS, ddl
from ordersight.sources.storage import (
    exists,
    list_folder,
    create_scratch_folder,
    scratch_scope,
)


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the declared schema of a source table.

    String timestamp columns are excluded because their stored type varies and no streaming job uses them.
    """
    if not exists(spark, folder):
        raise MissingInputError(f"Missing input: {folder}")
    columns = {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if name not in STRING_TIMESTAMP_COLUMNS
    }
    return (
        spark.readStream.schema(ddl(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def checkpoint_path(folder: str) -> str:
    """Return the checkpoint location of the streaming job in ``folder``."""
    return f"{folder}/checkpoint"


def count_committed_batches(spark: SparkSession, folder: str) -> int:
    """Count the committed batches of the job in ``folder``. Spark will not replay these."""
    commits = list_folder(spark, f"{checkpoint_path(folder)}/commits")
    return max((int(name) + 1 for name in commits if name.isdecimal()), default=0)


def checkpointed_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer that triggers every ``interval``, or if unset, processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path(folder)
    ).trigger(**trigger)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and the table version to write. Version 0 is the empty initial state.

    Each batch is materialized first, so stateful operators run only once and the optimizer knows the batch size.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_df.write.parquet(path := f"{create_scratch_folder(spark)}/batch")
            # Read with the outer session, because the stream's own session has adaptive query execution disabled.
            handler(spark.read.schema(batch_df.schema).parquet(path), batch_id + 1)

    return (
        checkpointed_writer(stream, folder, interval)
        .foreachBatch(process_batch)
        .start()
    )
