"""Repair conversations at minimum edit cost to an optional system turn followed by alternating user/assistant turns.

Each row is encoded as one symbol, and only the distinct symbol sequences (*signatures*) are solved, using the shared
automaton in :mod:`ordersight.llm.repair_automaton`. Rows are sorted, compared and edited in bounded chunks, so
conversation sizes may be arbitrarily skewed: only one character per row is ever collected for a conversation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersight.llm.frames import join_salted, with_salt, collect_salts, stage
from ordersight.llm.repair_automaton import (
    DELETE,
    DOOMED,
    INSERT,
    KEEP,
    SOUND,
    TRUNCATED,
    EditCosts,
    SuffixAutomaton,
)
from ordersight.llm.text import text_or_empty
from ordersight.operators.ordering import running_totals

# Symbols for each fault type, one for each of the four roles in ``SOUND``, in the same order.
_FAULT_SYMBOLS = {"blank": "0123", "duplicate": "4567", "truncated": TRUNCATED}
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_PIECE_ROWS = 4096
_TIEBREAK_CHARS = 64


@dataclass(frozen=True)
class RepairResult:
    """The result of :func:`repair_conversations`.

    Attributes:
        report: one row per ``conv_id``, with counts of ``gaps`` in its turn numbers, of ``blank``, ``duplicate`` and
            ``truncated`` rows, and of ``illegal`` role transitions; the repair ``cost``; and the ``audit``, an edit
            script with the first letter of each edit in order: Keep, Rerole, Delete or Insert.
        turns: the repaired rows: ``conv_id``, zero-based ``turn``, ``role``, ``text`` and the ``edit`` applied.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Detect and repair faults in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A row is assigned the first fault that applies: *blank* if it is empty or only ASCII whitespace, *duplicate* if an
    earlier row has the same role and text, or *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and
    duplicate rows are always deleted, and inserted rows have an empty text. Roles are identified by their first letter.
    Ties between minimum-cost repairs are broken by choosing the audit that sorts first in ASCII order.

    Rows are ordered by turn, nulls first, with ties broken by role, text prefix and then a hash of the full content. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Repeated rows count
    as duplicates. Texts of any length are compared and returned in full. Other columns are ignored, and empty input
    returns empty results.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    content_hash = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    # Wrap the id in a struct to make it a null-safe join key.
    columns = {
        "conversation": F.struct("conv_id"),
        "role": role,
        "text": text,
        "content": content_hash,
    }
    source_turns = turns.select(
        "turn", *[column.alias(name) for name, column in columns.items()]
    )

    rows = stage(_deduplicate_with_positions(source_turns))
    signatures = with_salt(stage(_build_signatures(rows)), ["conversation"])
    report = stage(
        join_salted(
            signatures, _solve_signatures(signatures, costs), ["backwards"]
        ).drop("backwards")
    )
    repaired = _apply_edits(_explode_edits(report), rows, source_turns)
    return RepairResult(
        *[
            df.select("conversation.conv_id", "*").drop("conversation")
            for df in (report, repaired)
        ]
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the newline-joined ``role:text`` lines for each ``conv_id`` in the repaired turns.

    Hashing is sequential, so each conversation streams through a single task, which holds one batch at a time.
    """
    schema = StructType([turns.schema["conv_id"]]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(conv_rows)[1])
            for _, line in conv_rows:
                digest.update(b"\n" + line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in batched(iter_digests(batches), _PIECE_ROWS)
        )

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.select(
        "conv_id", F.concat_ws(":", "role", "text").cast("binary")
    ).mapInArrow(hash_partition, schema)


def _deduplicate_with_positions(source_turns: DataFrame) -> DataFrame:
    """Deduplicate rows and drop their texts, recording each row's number of ``copies`` and first ``position``."""
    initial = F.left("role", F.lit(1))
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    annotated = source_turns.select(
        "conversation",
        "turn",
        F.struct(
            F.left("role", F.lit(_TIEBREAK_CHARS)),
            F.left("text", F.lit(_TIEBREAK_CHARS)),
        ).alias("opening"),
        "content",
        F.when(initial.isin(*SOUND), initial).otherwise(SOUND[-1]).alias("initial"),
        F.when(last_char == "", "blank")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
        .alias("fault"),
    )
    distinct = stage(
        annotated.groupBy(*annotated.columns).agg(F.count("*").alias("copies"))
    )
    order = "conversation", "turn", "opening", "content"
    indexed = running_totals(
        distinct,
        order,
        {"rows": F.col("copies")},
        {"earlier": ["conversation"]},
        stored=True,
    )
    return indexed.withColumnRenamed("earlier_rows", "position").drop("opening")


def _build_signatures(rows: DataFrame) -> DataFrame:
    """Compute each conversation's fault counts and its reversed signature, ``backwards``."""
    first_positions = rows.groupBy("conversation", "content").agg(
        F.min("position").alias("position")
    )
    first_positions = first_positions.select(
        "conversation", "position", F.lit(True).alias("is_first")
    )
    fault_symbols = {
        fault: F.translate("initial", SOUND, symbols)
        for fault, symbols in _FAULT_SYMBOLS.items()
    }
    repeat_symbol = F.when(F.col("fault") == "blank", fault_symbols["blank"]).otherwise(
        fault_symbols["duplicate"]
    )
    first_symbol = (
        F.when(F.isnull("is_first") | (F.col("fault") == "blank"), repeat_symbol)
        .when(F.col("fault") == "truncated", fault_symbols["truncated"])
        .otherwise(F.col("initial"))
    )
    chunks = (
        rows.join(first_positions, ["conversation", "position"], "left")
        .withColumn(
            "symbols",
            F.concat(
                first_symbol, F.repeat(repeat_symbol, F.col("copies").cast("int") - 1)
            ),
        )
        .groupBy("conversation", F.expr(f"position div {_PIECE_ROWS}").alias("piece"))
        .agg(_concat_symbols_by("position"))
    )
    n_expected_turns = F.max("turn").cast("decimal(20)") - F.min("turn") + 1
    gaps = (
        F.zeroifnull(n_expected_turns - F.count_distinct("turn"))
        .try_cast("long")
        .alias("gaps")
    )
    signatures = chunks.groupBy("conversation").agg(_concat_symbols_by("piece"))

    roles = F.translate(
        "symbols", "".join(_FAULT_SYMBOLS.values()), SOUND * len(_FAULT_SYMBOLS)
    )
    delete_symbols = _FAULT_SYMBOLS["blank"] + _FAULT_SYMBOLS["duplicate"]
    return signatures.join(
        rows.groupBy("conversation").agg(gaps), "conversation"
    ).select(
        "conversation",
        "gaps",
        *[
            _count_chars("symbols", symbols).alias(fault)
            for fault, symbols in _FAULT_SYMBOLS.items()
        ],
        (F.length(F.regexp_replace(roles, "[sa](?=u)|u(?=a)", "")) - 1)
        .cast("long")
        .alias("illegal"),
        F.reverse(
            F.translate("symbols", delete_symbols, DOOMED * len(delete_symbols))
        ).alias("backwards"),
    )


def _solve_signatures(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the repair ``cost`` and ``audit`` for each distinct signature.

    Reversed signatures are range-partitioned and sorted, so each task handles a few complete branches of the automaton.
    Only the nodes on the path to a partition boundary are built twice.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(costs)
        for batch in batches:
            solutions = [
                automaton.solve(reversed_signature)
                for reversed_signature in batch["backwards"].to_pylist()
            ]
            with_cost = batch.append_column(
                "cost", pa.array([cost for cost, _ in solutions], pa.int64())
            )
            yield with_cost.append_column(
                "audit", pa.array([audit for _, audit in solutions], pa.string())
            )

    distinct = signatures.groupBy("backwards").agg(collect_salts())
    partitioned = distinct.repartitionByRange(
        F.left("backwards", F.lit(_TIEBREAK_CHARS)), F.xxhash64("backwards")
    )
    schema = StructType(
        [*distinct.schema, *StructType.fromDDL("cost long, audit string")]
    )
    return partitioned.sortWithinPartitions("backwards").mapInArrow(
        solve_partition, schema
    )


def _explode_edits(report: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with its ``edit``, source ``position`` and expected ``speaker``."""
    chunks = report.select(
        "conversation",
        (F.length("audit") - _count_chars("audit", DELETE)).alias("n_turns"),
        F.posexplode(
            F.regexp_extract_all("audit", F.lit(f".{{1,{_PIECE_ROWS}}}"), 0)
        ).alias("piece", "edit"),
    )
    conv_window = (
        Window.partitionBy("conversation")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = (
        Window.partitionBy("conversation", "piece")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = {
        "position": F.length("edit") - _count_chars("edit", INSERT),
        "turn": F.length("edit") - _count_chars("edit", DELETE),
    }
    steps = (
        chunks.withColumns(
            {
                name: F.zeroifnull(F.sum(delta).over(conv_window))
                for name, delta in deltas.items()
            }
        )
        .repartition("conversation", "piece")
        .select(
            "conversation",
            "n_turns",
            "piece",
            *deltas,
            F.posexplode(F.split("edit", "")).alias("step", "edit"),
        )
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.sum(delta).over(chunk_window))
                for name, delta in deltas.items()
            }
        )
    )
    return steps.where(F.col("edit") != DELETE).select(
        "conversation",
        "turn",
        "edit",
        "position",
        F.when((F.col("n_turns") - F.col("turn")) % 2 == 1, "assistant")
        .otherwise("user")
        .alias("speaker"),
    )


def _apply_edits(
    edits: DataFrame, rows: DataFrame, source_turns: DataFrame
) -> DataFrame:
    """Build the repaired turns by joining edits to their source texts. Only this step shuffles the full texts."""
    join_keys = ["conversation", "content"]
    texts = source_turns.drop("turn").dropDuplicates(join_keys)
    # Force a sort-merge join: the optimizer estimates one byte per edit from the audits and would broadcast too much.
    matched = (
        edits.where(F.col("edit") != INSERT)
        .hint("merge")
        .join(rows.drop("turn"), ["conversation", "position"])
    )
    retained = matched.join(texts, join_keys)
    role = (
        F.when(F.col("edit") == KEEP, F.col("role"))
        .otherwise(F.col("speaker"))
        .alias("role")
    )
    inserted = edits.where(F.col("edit") == INSERT).select(
        "conversation", "turn", "speaker", F.lit(""), "edit"
    )
    return retained.select("conversation", "turn", role, "text", "edit").union(inserted)


def _concat_symbols_by(place: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(place, "symbols")))["symbols"], ""
    ).alias("symbols")


def _count_chars(text: str, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")
