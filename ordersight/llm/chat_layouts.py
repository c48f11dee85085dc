"""Normalize prompt, instruction and message records of many layouts to canonical turns, using schema fingerprints.

A record's nested field paths, such as ``messages[].role``, are hashed to its *fingerprint*. Each distinct fingerprint
is matched once against the declared layouts, and every record is then converted using the matching layout, so one
table may mix layouts freely. Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.frames import let
from ordersight.llm.text import text_or_empty

# Fingerprints cover only declared paths, so there are at most 2 ** 20 and their lookup table can be broadcast.
MAX_DECLARED_PATHS = 20

_TURNS_SCHEMA = "array<struct<turn: long, role: string, text: string>>"


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. For an array, concatenate its strings and the ``text`` fields of its objects."""

    def get_part_text(part: Column) -> Column:
        is_object = F.isnotnull(_get_variant_field(part, "", "map<string, variant>"))
        return F.when(is_object, _get_variant_field(part, "text", "string")).otherwise(
            _get_variant_field(part, "", "string")
        )

    joined = F.array_join(
        F.transform(_get_variant_field(value, path, "array<variant>"), get_part_text),
        "",
    )
    return F.coalesce(joined, _get_variant_field(value, path, "string"))


def _build_turn(number: Column, role: Column, text: Column) -> Column:
    return F.struct(
        number.cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )


@dataclass(frozen=True)
class FieldTurnMapping:
    """Maps ``fields`` to one turn with a fixed role, joining their non-empty values with a blank line."""

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the turn is optional and has no text."""
        text = F.concat_ws(
            "\n\n",
            F.array_remove(
                F.array(*[_extract_text(record, path) for path in self.fields]), ""
            ),
        )
        turn_array = F.array(_build_turn(F.lit(None), F.lit(self.role), text))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each object in the array at ``path`` to a turn, or the record itself if ``path`` is ``None``."""

    path: str | None
    role: str
    text: str
    number: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """Return the turns, with roles mapped through ``role_names``. Unmapped roles are left unchanged."""

        def convert_message(message: Column) -> Column:
            raw_role = _get_variant_field(message, self.role, "string")
            role = F.coalesce(
                *[F.when(raw_role == old, new) for old, new in self.role_names.items()],
                raw_role,
            )
            number = (
                _get_variant_field(message, self.number, "long")
                if self.number
                else F.lit(None)
            )
            return _build_turn(number, role, _extract_text(message, self.text))

        messages = (
            F.array(record)
            if self.path is None
            else _get_variant_field(record, self.path, "array<variant>")
        )
        return F.coalesce(
            F.transform(messages, convert_message), F.array().cast(_TURNS_SCHEMA)
        )


@dataclass(frozen=True)
class Layout:
    """A mapping for records that contain all ``paths``. A path ending in ``?`` is nullable.

    If ``numbered`` is set, turn numbers come from the record; otherwise turns are numbered in the order of ``parts``.
    """

    name: str
    paths: tuple[str, ...]
    parts: tuple[FieldTurnMapping | MessageListMapping, ...]
    numbered: bool = False


_SYSTEM_TURN_MAPPING = FieldTurnMapping(
    "system", ("system", "system_prompt"), optional=True
)


def _build_qa_layout(question: str, answer: str, *context_fields: str) -> Layout:
    parts = (
        _SYSTEM_TURN_MAPPING,
        FieldTurnMapping("user", (question, *context_fields)),
        FieldTurnMapping("assistant", (answer,)),
    )
    return Layout(f"{question}_{answer}", (question, answer), parts)


# Layouts of common public instruction datasets. Each record uses the first layout that matches.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN_MAPPING, MessageListMapping("messages", "role", "content")),
    ),
    Layout(
        "from_value",
        ("conversations[].from",),
        (
            _SYSTEM_TURN_MAPPING,
            MessageListMapping(
                "conversations",
                "from",
                "value",
                role_names={"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    _build_qa_layout("instruction", "output", "input"),
    _build_qa_layout("instruction", "response", "context"),
    _build_qa_layout("prompt", "completion"),
    _build_qa_layout("prompt", "response"),
    _build_qa_layout("question", "response"),
    _build_qa_layout("question", "answer", "context"),
    Layout(
        "turn_rows",
        ("role?", "text?"),
        (MessageListMapping(None, "role", "text", number="turn"),),
        numbered=True,
    ),
)


def extract_field_paths(
    record: Column, depth: int, prefix: Column | str = ""
) -> Column:
    """Return a variant's sorted field paths, up to ``depth`` levels: ``a?`` for every field, plus ``a`` if non-null."""

    def get_entry_paths(entry: Column) -> Column:
        path = F.concat(F.lit(prefix), entry["key"])
        value = entry["value"]
        non_null_path = F.when(F.isnotnull(value) & ~F.is_variant_null(value), path)
        field_paths = F.array_compact(
            F.array(F.concat(path, F.lit("?")), non_null_path)
        )
        if depth == 1:
            return field_paths

        def get_nested_paths(items: Column) -> Column:
            child_prefix = F.concat(path, F.when(F.isnull(items), ".").otherwise("[]."))
            children = F.coalesce(items, F.array(value))
            return F.flatten(
                F.transform(
                    children,
                    lambda child: extract_field_paths(child, depth - 1, child_prefix),
                )
            )

        return F.concat(
            field_paths,
            let(_get_variant_field(value, "", "array<variant>"), get_nested_paths),
        )

    paths = F.flatten(
        F.transform(
            F.map_entries(_get_variant_field(record, "", "map<string, variant>")),
            get_entry_paths,
        )
    )
    return F.sort_array(
        F.array_distinct(F.coalesce(paths, F.array().cast("array<string>")))
    )


def profile_layouts(
    records: DataFrame, record: Column, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the declared ``paths``, ``n_records`` and ``layout`` (null if unmatched) of each ``fingerprint``."""
    grouped = _with_schema_fingerprint(
        records.select(record.alias("record")), layouts
    ).groupBy("fingerprint", "paths")
    matches = [
        F.when(
            F.size(F.array_except(F.lit(list(layout.paths)), "paths")) == 0, layout.name
        )
        for layout in layouts
    ]
    return grouped.agg(F.count("*").alias("n_records")).withColumn(
        "layout", F.coalesce(*matches)
    )


def to_canonical_turns(
    records: DataFrame,
    record: Column,
    layouts: Sequence[Layout] = LAYOUTS,
    id_column: str = "conv_id",
) -> DataFrame:
    """Convert records to rows of ``conv_id``, ``turn``, ``role`` and ``text``, without shuffling them.

    A missing or null role or text becomes an empty string. A record that is null, matches no layout or has no messages
    produces one placeholder row with a null role and text, so its conversation still appears in the output. Duplicate
    records produce duplicate turns. No other column is read or carried over.

    Args:
        record: a variant column, such as ``F.try_parse_json("line")`` or ``F.to_variant_object(F.struct(...))``.
    """
    layout_lookup = F.broadcast(
        profile_layouts(records, record, layouts).select("fingerprint", "layout")
    )
    fingerprinted = _with_schema_fingerprint(
        records.select(F.col(id_column).alias("conv_id"), record.alias("record")),
        layouts,
    )
    turns = F.coalesce(
        *[
            F.when(F.col("layout") == layout.name, _convert_to_turns(layout))
            for layout in layouts
        ]
    )
    return fingerprinted.join(layout_lookup, "fingerprint", "left").select(
        "conv_id", F.inline_outer(turns)
    )


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    declared_paths = sorted({path for layout in layouts for path in layout.paths})
    if not 0 < len(declared_paths) <= MAX_DECLARED_PATHS:
        raise ValueError(
            f"The layouts must declare from 1 to {MAX_DECLARED_PATHS} paths."
        )
    record_paths = extract_field_paths(
        F.col("record"), 1 + max(path.count(".") for path in declared_paths)
    )
    with_paths = records.withColumn(
        "paths", F.array_intersect(record_paths, F.lit(declared_paths))
    )
    return with_paths.withColumn("fingerprint", F.xxhash64("paths"))


def _convert_to_turns(layout: Layout) -> Column:
    def normalize_turn(turn: Column, index: Column) -> Column:
        number = turn["turn"] if layout.numbered else index
        return _build_turn(
            number, text_or_empty(turn["role"]), text_or_empty(turn["text"])
        )

    return F.transform(
        F.concat(*[part.turns(F.col("record")) for part in layout.parts]),
        normalize_turn,
    )
