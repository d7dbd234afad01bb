"""Detect conversation faults and repair conversation structure with minimum-cost edits.

Conversations are repaired in parts with a bounded row count, and most fit in a single part. For
longer ones, each part is first summarized as the transition costs between all pairs of grammar
states. The same decoder then runs over these summaries to find each part's start and end state.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gleanery.llm.survivors import Transition, SurvivorPaths
from gleanery.llm.turn_grammar import (
    END,
    MARGIN,
    MUST_GO,
    START,
    find_min_cost_edits,
    crossings,
)
from gleanery.llm.words import sanitize_text
from gleanery.operators.lookup import Lookup
from gleanery.operators.ordering import with_row_number
from gleanery.sources.workspace import stage

ROWS_PER_PART = 256
FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)
_BOUNDARY_STATES_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "part", "source", "target"), pa.int64())
)
_EDIT_STEP_TYPE = pa.struct(
    {"row": pa.int32(), "edit": pa.string(), "role": pa.string(), "cost": pa.int32()}
)
_ROWS_PER_BATCH = 2048


def repair_conversations(
    turns_df: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Repair each conversation to an optional system row followed by user/assistant pairs.

    Reads `conv_id`, `turn`, `role` and `text`, and ignores other columns. Rows are ordered by turn
    (nulls first), then by role and text. Roles are identified by their first letter. A row's `fault`
    is the first that applies of `blank`, `duplicate` (same role and text as an earlier row) and
    `truncated` (does not end in `.`, `!` or `?`). Blank and duplicate rows are always deleted. Ties
    between equal-cost repairs are broken by the lexicographic order of their edit codes.

    Returns `conv_id`, `part` (the sort key within a conversation), `is_whole` (true for single-part
    conversations) and `edits`. Each edit has an `edit` code (K, R, D or I), a `cost`, the input
    row's `turn`, `fault` and `old_role`, and the resulting `role` and `text`. The edits other than
    D make up the repaired rows.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation.
    Texts are never truncated, and `rows_per_part` does not affect the edits. Empty input produces
    empty output.
    """
    conversation_key = F.struct(F.col("conv_id").cast("bigint").alias("conv_id"))
    sanitized_df = turns_df.select(
        conversation_key.alias("conversation"),
        F.col("turn").cast("bigint").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    row_counts_df = sanitized_df.groupBy("conversation").agg(
        F.count("*").alias("n_rows")
    )
    oversized_lookup = Lookup(
        row_counts_df.where(F.col("n_rows") > rows_per_part), ["conversation"]
    )
    if oversized_lookup.table.isEmpty():
        return _repair_parts(_build_unsplit_parts(sanitized_df))
    joined_df = oversized_lookup.join(sanitized_df, ["turn", "role", "text"])
    unsplit_repairs_df = _repair_parts(
        _build_unsplit_parts(joined_df.where(F.isnull("n_rows")))
    )
    parts_df = _split_into_parts(joined_df.where(F.isnotnull("n_rows")), rows_per_part)
    return unsplit_repairs_df.unionByName(
        _repair_parts(_with_boundary_states(parts_df))
    )


def extract_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Return the repaired rows (`conv_id`, `role`, `text`), with `part` and `position` as sort keys."""
    retained_edits = F.filter("edits", lambda edit: edit["edit"] != "D")
    exploded_df = repairs_df.select(
        "conv_id", "part", F.posexplode(retained_edits).alias("position", "row")
    )
    return exploded_df.select(
        "conv_id", "part", "position", "row.role", "row.text", "row.edit"
    )


def build_repair_report(
    repairs_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its fault counts, edit `cost`, `audit` string and digest.

    `gaps` counts missing turn numbers, and `illegal` counts invalid transitions between adjacent
    roles. `repaired_sha256` hashes the `role:text` lines. The parts of a long conversation are
    streamed one at a time, so only the audit string (one letter per edit) accumulates in memory.
    A `conv_id` in `expected_df` that has no rows gets zero counts and the empty string's digest.
    """
    split_df = repairs_df.where("NOT is_whole").repartition("conv_id")
    split_df = split_df.sortWithinPartitions("conv_id", "part")
    unsplit_reports_df, split_reports_df = (
        df.select("conv_id", "edits").mapInArrow(
            _build_report_batches, from_arrow_schema(_REPORT_SCHEMA)
        )
        for df in (repairs_df.where("is_whole"), split_df)
    )
    reports_df = unsplit_reports_df.unionByName(split_reports_df)
    if expected_df is None:
        return reports_df
    default_columns = {
        name: F.lit(value) for name, value in _build_report_row([]).items()
    }
    defaults_df = expected_df.select("conv_id").distinct().withColumns(default_columns)
    longest_report = F.max_by(
        F.struct(*_REPORT_SCHEMA.names[1:]), F.length("audit")
    ).alias("report")
    return (
        reports_df.unionByName(defaults_df)
        .groupBy("conv_id")
        .agg(longest_report)
        .select("conv_id", "report.*")
    )


def _aggregate_parts(turns_df: DataFrame) -> DataFrame:
    """Aggregate each part into its sorted `rows`, their `faults` and the decoder input `shape`."""

    def detect_fault(row: Column, index: Column) -> Column:
        is_duplicate = row["repeats"] | (
            F.array_position("said", F.col("said")[index]) <= index
        )
        last_char = F.right(F.rtrim(row["text"], F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
        blank_or_duplicate = F.when(last_char == "", "blank").when(
            is_duplicate, "duplicate"
        )
        return blank_or_duplicate.when(~last_char.isin(*".!?"), "truncated")

    def encode_row(row: Column, fault: Column) -> Column:
        initial = F.left(row["role"], F.lit(1))
        role_code = F.when(initial.isin(*"sua"), initial).otherwise("o")
        symbol = F.when(fault.isNull(), role_code).when(
            fault == "truncated", F.upper(role_code)
        )
        return symbol.otherwise(MUST_GO)

    sorted_rows = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "repeats"))
    )
    return (
        turns_df.groupBy("conversation", "part")
        .agg(sorted_rows.alias("rows"))
        .withColumn("said", F.arrays_zip("rows.role", "rows.text"))
        .withColumn("faults", F.transform("rows", detect_fault))
        .withColumn("shape", F.array_join(F.zip_with("rows", "faults", encode_row), ""))
        .drop("said")
    )


def _build_unsplit_parts(turns_df: DataFrame) -> DataFrame:
    parts_df = _aggregate_parts(
        turns_df.withColumns({"part": F.lit(0).cast("bigint"), "repeats": F.lit(False)})
    )
    boundary_values = {"source": START, "target": END, "is_whole": True}
    return parts_df.withColumns(
        {name: F.lit(value) for name, value in boundary_values.items()}
    )


def _split_into_parts(turns_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Split long conversations with a range sort. Flag duplicates first, as they can span parts."""
    id_columns = {
        "row_id": F.monotonically_increasing_id(),
        "digest": F.sha2("text", 256),
    }
    turns_df = stage(turns_df.withColumns(id_columns))
    dedup_keys = ["conversation", "role", "digest"]
    first_row_id = F.min(F.struct("turn", "row_id"))["row_id"].alias("first")
    duplicates_df = (
        turns_df.groupBy(*dedup_keys)
        .agg(first_row_id, F.count("*").alias("n"))
        .where("n > 1")
    )
    joined_df = Lookup(duplicates_df, dedup_keys).join(turns_df, ["row_id"])
    sort_keys = ["conversation", "turn", "role", "text", "row_id"]
    is_duplicate = (F.coalesce("first", "row_id") != F.col("row_id")).alias("repeats")
    numbered_df = with_row_number(
        joined_df.select(*sort_keys, is_duplicate), sort_keys, "position"
    )
    return stage(
        _aggregate_parts(
            numbered_df.withColumn("part", F.expr(f"position div {rows_per_part}"))
        )
    )


def _with_boundary_states(parts_df: DataFrame) -> DataFrame:
    """Add each part's start and end states (`source`, `target`) on the minimum-cost repair path."""

    @F.arrow_udf("array<array<bigint>>")
    def compute_transitions(shapes: pa.Array, is_last: pa.Array) -> pa.Array:
        part_transitions = map(crossings, shapes.to_pylist(), is_last.to_pylist())
        return pa.array(part_transitions, pa.list_(pa.list_(pa.int64())))

    last_parts_df = parts_df.groupBy("conversation").agg(F.max("part").alias("last"))
    shapes_df = Lookup(last_parts_df, ["conversation"]).join(
        parts_df["conversation", "part", "shape"], ["part"]
    )
    transitions = compute_transitions("shape", F.col("part") == F.col("last")).alias(
        "moves"
    )
    summaries_df = shapes_df.select("conversation.conv_id", "part", transitions)
    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    states_df = sorted_df.mapInArrow(
        _compute_boundary_states, from_arrow_schema(_BOUNDARY_STATES_SCHEMA)
    )
    states_df = states_df.withColumn("conversation", F.struct("conv_id")).drop(
        "conv_id"
    )
    joined_df = parts_df.join(
        Lookup(states_df, ["conversation", "part"]).side, ["conversation", "part"]
    )
    return joined_df.withColumn("is_whole", F.lit(False))


def _compute_boundary_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_boundary_states() -> Iterator[tuple]:
        for conv_id, parts in groupby(_iter_rows(batches), itemgetter("conv_id")):
            survivors = SurvivorPaths(START, MARGIN)
            for part in parts:
                transitions = [
                    Transition(*fields, (part["part"], rank))
                    for *fields, rank in part["moves"]
                ]
                for transition in survivors.advance(transitions):
                    yield conv_id, transition.label[
                        0
                    ], transition.source, transition.target

    for chunk in batched(iter_boundary_states(), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_BOUNDARY_STATES_SCHEMA))
        )


def _repair_parts(parts_df: DataFrame) -> DataFrame:
    """Decode each part's shape into edit steps and apply them. The texts stay in the JVM."""

    @F.arrow_udf(from_arrow_type(pa.list_(_EDIT_STEP_TYPE)))
    def decode_shapes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache the results, since short conversations have few distinct shapes.
        get_steps = lru_cache(2**12)(_compute_edit_steps)
        for batch in batches:
            yield pa.array(
                [get_steps(**kwargs) for kwargs in batch.to_pylist()],
                pa.list_(_EDIT_STEP_TYPE),
            )

    def apply_step(step: Column) -> Column:
        row = F.get("rows", step["row"])
        return F.struct(
            step["edit"].alias("edit"),
            step["cost"].alias("cost"),
            row["turn"].alias("turn"),
            F.get("faults", step["row"]).alias("fault"),
            row["role"].alias("old_role"),
            F.coalesce(step["role"], row["role"]).alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
        )

    decoded_df = parts_df.withColumn(
        "steps", decode_shapes(F.struct("shape", "source", "target"))
    )
    edits = F.transform("steps", apply_step).alias("edits")
    return decoded_df.select("conversation.conv_id", "part", "is_whole", edits)


def _compute_edit_steps(shape: str, source: int, target: int) -> list[tuple]:
    """Return the minimum-cost edits, each with its row index (None for insertions)."""
    edits = find_min_cost_edits(shape, source, target)
    row_indices = accumulate((edit.edit != "I" for edit in edits), initial=0)
    return [
        (None if edit.edit == "I" else index, *edit)
        for edit, index in zip(edits, row_indices)
    ]


def _build_report_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    reports = (
        {
            "conv_id": conv_id,
            **_build_report_row(edit for part in parts for edit in part["edits"]),
        }
        for conv_id, parts in groupby(_iter_rows(batches), itemgetter("conv_id"))
    )
    for chunk in batched(reports, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _REPORT_SCHEMA)


def _build_report_row(edits: Iterable[dict]) -> dict:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for edit in edits:
        audit += edit["edit"].encode()
        counts["cost"] += edit["cost"]
        counts[edit["fault"]] += 1
        if edit["edit"] != "D":
            digest.update(f"{separator}{edit['role']}:{edit['text']}".encode())
            separator = "\n"
        if edit["edit"] != "I":
            initial = edit["old_role"][:1]
            if prev_initial is not None:
                counts["illegal"] += (
                    prev_initial + initial not in VALID_ROLE_TRANSITIONS
                )
            if prev_turn is not None:
                counts["gaps"] += max(edit["turn"] - prev_turn - 1, 0)
            prev_turn, prev_initial = edit["turn"], initial
    totals = {name: counts[name] for name in _COUNT_COLUMNS}
    return {**totals, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to dicts lazily, because each row may hold many texts."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
