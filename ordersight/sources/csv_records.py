"""Split CSV files into records in parallel, with support for multiline quoted fields.

Spark splits a text file at arbitrary line boundaries into byte ranges, here called *blocks*. Whether a block starts
inside a quoted field depends on all preceding quotes. The first pass therefore reduces each block to a quote state
transition, and a prefix scan over each file's transitions gives every block its start state. The second pass joins
lines into records locally within each block. Only fragments of records that span a block boundary are shuffled.
"""

import sys
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.marketplace import MissingInputError

# Match complete fields followed by an unclosed quoted field. A quote in an unquoted field, as in 5" disk, is literal.
_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
_BLANK_LINES = ["", "\r"]
_FRAGMENT_SCHEMA = (
    "block long, piece long, text string, is_header boolean, cut_record long"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _BlockStartState(NamedTuple):
    """Parser state at the start of a block. ``open_record`` is the block where the continued record began, if any."""

    number: int
    opens_file: bool
    open_record: int | None


def read_records(
    spark: SparkSession, paths: Mapping[int, str], line_end: str = "\n"
) -> DataFrame:
    """Read every non-header ``record`` from indexed files or directories, which must all have the same header.

    ``position`` sorts by path index, then file name within a directory, then position in the file. One summary per
    block is collected to the driver, where Spark already holds a list of blocks. Each compressed file is one block.
    """
    lines = reduce(
        DataFrame.union,
        [
            _read_lines(spark, path, path_index, line_end)
            for path_index, path in paths.items()
        ],
    )
    blocks = sorted(_quote_state_transitions(lines).collect())
    headers = {
        block.header: block.file
        for block in blocks
        if block.offset == 0 and block.header is not None
    }
    if line_end == "\n" and any("\r" in header for header in headers):
        return read_records(spark, paths, line_end="\r")
    if len(headers) > 1:
        raise MissingInputError(
            f"Missing input: one header for {' and '.join(list(headers.values())[:2])}"
        )

    start_states = {}
    partial_record_blocks = []
    open_record = None
    for index, block in enumerate(blocks):
        start_state = _BlockStartState(
            (block.place << 32) + index,
            block.offset == 0,
            None if block.offset == 0 else open_record,
        )
        starts_in_quotes = start_state.open_record is not None
        if (
            not (
                (starts_in_quotes if block.forced is None else block.forced)
                + block.n_flips
            )
            % 2
        ):
            open_record = None
        elif block.closes or not starts_in_quotes:
            open_record = start_state.number
        start_states[block.block] = tuple(start_state)
        partial_record_blocks += [block.block] * (
            starts_in_quotes or open_record is not None
        )

    broadcast_states = spark.sparkContext.broadcast(start_states)
    records = (
        _record_fragments(lines, broadcast_states, line_end)
        .where("cut_record IS NULL")
        .drop("cut_record")
    )
    if partial_record_blocks:
        fragments = _record_fragments(
            lines.where(f"block IN ({', '.join(map(str, partial_record_blocks))})"),
            broadcast_states,
            line_end,
        )
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct(*records.columns))
        ).alias("own")
        grouped_fragments = (
            fragments.where("cut_record IS NOT NULL")
            .groupBy("cut_record")
            .agg(sorted_fragments)
        )
        reassembled_record = (
            F.col("own")[0]
            .withField("text", F.array_join("own.text", line_end))
            .alias("record")
        )
        records = records.union(
            grouped_fragments.select(reassembled_record).select("record.*")
        )
    position = F.struct("block", "piece").alias("position")
    record = _strip_carriage_return("text").alias("record")
    return (
        records.where(~F.col("is_header"))
        .select(position, record)
        .where("record <> ''")
    )


def _strip_carriage_return(column: str) -> Column:
    return F.when(
        F.col(column).endswith("\r"), F.left(column, F.length(column) - 1)
    ).otherwise(F.col(column))


def _read_lines(
    spark: SparkSession, path: str, path_index: int, line_end: str
) -> DataFrame:
    """Read lines, flagging whether each ends in quotes if it starts outside (``opens``) or inside (``stays``) them."""
    metadata = F.col("_metadata")
    source_columns = {
        "place": F.lit(path_index),
        "file": metadata["file_path"],
        "offset": metadata["file_block_start"],
    }
    text = F.col("value")
    has_quote = F.col("value").contains('"')
    return spark.read.text(path, lineSep=line_end).select(
        *[column.alias(name) for name, column in source_columns.items()],
        F.xxhash64(*source_columns.values()).alias("block"),
        text.alias("text"),
        (has_quote & text.rlike(_ENDS_IN_QUOTES)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES)).alias("stays"),
    )


def _quote_state_transitions(lines: DataFrame) -> DataFrame:
    """Summarize how each block changes the quote state.

    A line preserves the state, toggles it or sets it unconditionally. A block therefore reduces to the last state set
    unconditionally (``forced``) and the number of toggles after it (``n_flips``).
    """
    forcing_line = "if(opens = stays, line, NULL)"
    toggling_lines = "collect_list(if(opens AND NOT stays, line, NULL))"
    header_candidate = F.when(
        (F.col("offset") == 0) & ~F.col("text").isin(_BLANK_LINES), F.col("line")
    )
    block_summaries = (
        lines.withColumn("line", F.monotonically_increasing_id())
        .groupBy("place", "file", "offset", "block")
        .agg(
            F.expr(f"max_by(opens, {forcing_line}) AS forced"),
            F.expr(
                f"size(filter({toggling_lines}, flip -> flip > coalesce(max({forcing_line}), -1))) AS n_flips"
            ),
            F.expr("bool_or(NOT stays) AS closes"),
            F.min_by("text", header_candidate).alias("header"),
        )
    )
    return block_summaries.withColumn(
        "header", F.lower(F.translate(_strip_carriage_return("header"), '"', ""))
    )


def _record_fragments(
    lines: DataFrame, start_states: Broadcast, line_end: str
) -> DataFrame:
    """Assemble the records in each block. Fragments of records that span blocks have ``cut_record`` set."""

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block_batches in groupby(
            _split_at_block_boundaries(batches), lambda batch: batch["block"][0].as_py()
        ):
            yield from _assemble_block_fragments(
                block_batches, _BlockStartState(*start_states.value[block_id]), line_end
            )

    utf8_lines = lines.select(
        "block", F.make_valid_utf8("text").alias("text"), "opens", "stays"
    )
    return utf8_lines.mapInArrow(assemble_partition, _FRAGMENT_SCHEMA)


def _split_at_block_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at block boundaries, since one task may read several blocks in sequence."""
    for batch in batches:
        end_offsets = pc.run_end_encode(batch["block"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *end_offsets]))


def _assemble_block_fragments(
    batches: Iterator[pa.RecordBatch], start_state: _BlockStartState, line_end: str
) -> Iterator[pa.RecordBatch]:
    """Join one block's lines into record fragments. Python only scans the quote flags; Arrow concatenates the text."""
    in_quotes = start_state.open_record is not None
    pending_lines = pa.array([], pa.string())
    n_fragments = 0
    expects_header = start_state.opens_file
    for batch in chain(batches, [None]):
        if batch is None:
            lines = pending_lines
            end_offsets = [len(pending_lines)] * in_quotes
        else:
            lines = pa.concat_arrays([pending_lines, batch["text"].cast(pa.string())])
            end_offsets = []
            quote_flags = zip(
                *[np.asarray(batch[name]).tolist() for name in ("opens", "stays")],
                strict=True,
            )
            for end, (opens_quote, stays_in_quotes) in enumerate(
                quote_flags, start=len(pending_lines) + 1
            ):
                if not (in_quotes := stays_in_quotes if in_quotes else opens_quote):
                    end_offsets.append(end)
        pending_lines = lines[max(end_offsets, default=0) :]
        if not end_offsets:
            continue

        fragments = pc.binary_join(
            pa.ListArray.from_arrays([0, *end_offsets], lines), line_end
        )
        fragment_indices = n_fragments + np.arange(len(end_offsets))
        is_header = np.zeros(len(end_offsets), bool)
        split_record_ids = [None] * len(end_offsets)
        if (
            expects_header
            and (
                header_index := pc.index(
                    pc.is_in(fragments, pa.array(_BLANK_LINES)), False
                ).as_py()
            )
            >= 0
        ):
            is_header[header_index], expects_header = True, False
        if n_fragments == 0 and start_state.open_record is not None:
            split_record_ids[0] = start_state.open_record
        elif batch is None:
            split_record_ids[0] = start_state.number
        n_fragments += len(end_offsets)
        columns = (
            np.full(len(end_offsets), start_state.number),
            fragment_indices,
            fragments,
            is_header,
            pa.array(split_record_ids, pa.int64()),
        )
        yield pa.record_batch(
            list(columns), names=["block", "piece", "text", "is_header", "cut_record"]
        )
