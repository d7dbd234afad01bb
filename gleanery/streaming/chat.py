"""Chat histories maintained incrementally from out-of-order events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.operators.lookup import Lookup
from gleanery.operators.ordering import SLICE_COLUMN
from gleanery.plans.chat.histories import (
    SLICE_BITS,
    history_clear_flag,
    slice_conversations,
    with_context,
)
from gleanery.sources.tables import read_parquet_or_empty
from gleanery.sources.versions import BucketedTable
from gleanery.sources.workspace import new_scratch_path, stage
from gleanery.streaming.runner import TriggerConfig, TableStream, save_batch

# The state table holds the events of each active history, plus events waiting for earlier turns.
# `epoch` is set only on a clear event that started a history, which supersedes all earlier events.
STATE_SCHEMA = (
    "conv_id bigint, turn int, role string, text string, clears int, epoch int"
)
CONTEXT_SCHEMA = """
    conv_id bigint, turn int, epoch int, n_messages int,
    messages array<struct<role: string, content: string>>"""


def get_session_state_table(spark: SparkSession, output: str) -> BucketedTable:
    """Return `chat_session_stream`'s state under `output`: active histories and buffered events."""

    def drop_obsolete_events(state_df: DataFrame) -> DataFrame:
        epoch_starts = (
            state_df.dropna(subset="epoch")
            .groupBy("conv_id")
            .agg(F.max("turn").alias("open"))
        )
        joined = Lookup(epoch_starts, ["conv_id"]).join(state_df, ["turn"])
        current = joined.filter(
            "open IS NULL OR turn > open OR (turn = open AND epoch IS NOT NULL)"
        )
        return current.select(*state_df.columns)

    return BucketedTable(
        spark, f"{output}/state", STATE_SCHEMA, "conv_id", drop_obsolete_events
    )


def chat_session_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the full history as of each user message to `contexts`, exactly once.

    Events are applied in turn order from 0, so an event is buffered until all earlier turns have
    arrived. A clear event resets the history to the greeting.

    The `state` table has one row per event rather than one value per conversation, so a very long
    conversation is spread across many tasks, as in the batch jobs. Each micro-batch reads only the
    buckets of the affected conversations, in a single scan, and writes only their new events.
    """
    output = output or new_scratch_path(spark, "chat_session_stream")
    stream = TableStream(spark, source, "chat_events", output, pace)
    state = get_session_state_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed last, so a batch with committed state has already written its contexts.
        if state.version() >= batch_id:
            return
        events = _annotate_events(
            stage(_summarize_slices(_union_with_stored_events(batch_df, state)))
        )
        is_new_request = ~F.col("was_ready") & (F.col("role") == "user")

        def save_contexts() -> None:
            contexts = with_context(events.filter("is_ready"), is_new_request)
            save_batch(contexts, f"{output}/contexts", batch_id)

        state.append(_get_new_state_rows(events), batch_id, save_contexts)

    incoming_events = stream.rows.filter(F.col("turn") >= 0).select(
        "conv_id", "turn", "role", "text", history_clear_flag().alias("clears")
    )
    stream.for_each_batch(incoming_events, process_batch)
    return read_parquet_or_empty(spark, f"{output}/contexts", CONTEXT_SCHEMA)


def _union_with_stored_events(batch_df: DataFrame, state: BucketedTable) -> DataFrame:
    """Union the batch's events, flagged `is_new`, with the stored events of their conversations."""
    new_events = batch_df.withColumns(
        {"epoch": F.lit(None).cast("int"), "is_new": F.lit(True)}
    )
    if state.version() < 0:
        return new_events
    conv_lookup = Lookup(batch_df.select("conv_id").distinct(), ["conv_id"])
    stored_events = conv_lookup.join(
        state.stored_near(conv_lookup.table), ["turn"], "inner"
    )
    return new_events.unionByName(stored_events.withColumn("is_new", F.lit(False)))


def _summarize_slices(events: DataFrame) -> DataFrame:
    """Collect and summarize each conversation slice's deduplicated `events` from `start` onward.

    `start` is the slice's latest epoch start, or else its first turn number. Turns are contiguous
    from there up to `ready_until`; `was_ready_until` is the same bound before this batch.
    """
    # Among duplicates of a turn, an epoch start sorts first, followed by a stored event.
    has_no_epoch = F.isnull("epoch").alias("is_plain")
    event = F.struct("turn", has_no_epoch, "is_new", "role", "text", "clears")
    slices = (
        slice_conversations(events)
        .groupBy("conv_id", SLICE_COLUMN)
        .agg(
            F.sort_array(F.collect_set(event)).alias("copies"),
            F.max(F.when(~has_no_epoch, F.struct("turn", "epoch"))).alias("opening"),
        )
    )

    def should_keep(candidate: Column, index: Column) -> Column:
        is_duplicate = candidate["turn"].eqNullSafe(F.get("copies", index - 1)["turn"])
        return (candidate["turn"] >= F.col("start")) & ~is_duplicate

    contiguous = F.filter(
        "events", lambda event, index: event["turn"] - index == F.col("start")
    )
    first_new_turn = F.array_min(
        F.filter("gapless", lambda event: event["is_new"])["turn"]
    )
    ready_until = F.col("start") + F.array_size("gapless")
    return (
        slices.withColumn(
            "start", F.coalesce("opening.turn", _first_turn(F.col(SLICE_COLUMN)))
        )
        .withColumn("events", F.filter("copies", should_keep))
        .withColumn("gapless", contiguous)
        .select(
            *("conv_id", SLICE_COLUMN, "events"),
            (F.col("opening.epoch") - 1).alias("forgotten_clears"),
            F.filter("gapless", lambda event: event["clears"] > 0)["turn"].alias(
                "clearing_turns"
            ),
            ready_until.alias("ready_until"),
            F.coalesce(first_new_turn, ready_until).alias("was_ready_until"),
        )
    )


def _first_turn(slice_index: Column) -> Column:
    return F.shiftleft(slice_index.cast("bigint"), SLICE_BITS)


def _with_slice_progress(slices: DataFrame) -> DataFrame:
    """Derive each slice's readiness and prior clear count, windowing over summaries, not events."""
    conv_window = Window.partitionBy("conv_id")
    preceding = conv_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_epoch_start = F.isnotnull("forgotten_clears")
    first_slice = F.max(F.when(has_epoch_start, F.col(SLICE_COLUMN)).otherwise(0)).over(
        conv_window
    )

    def preceding_slices_complete(bound_col: str) -> Column:
        n_complete = F.count_if(
            F.col(bound_col) == _first_turn(F.col(SLICE_COLUMN) + 1)
        ).over(preceding)
        return n_complete == F.col(SLICE_COLUMN) - F.col("first")

    pruned_clears = F.zeroifnull("forgotten_clears")
    clears_before = F.zeroifnull(
        F.sum(pruned_clears + F.array_size("clearing_turns")).over(preceding)
    )
    active_slices = slices.withColumn("first", first_slice).filter(
        F.col(SLICE_COLUMN) >= F.col("first")
    )
    progress = active_slices.select(
        *("conv_id", SLICE_COLUMN, "clearing_turns"),
        preceding_slices_complete("ready_until").alias("is_reached"),
        preceding_slices_complete("was_ready_until").alias("was_reached"),
        (pruned_clears + clears_before).alias("clears_before"),
    )
    last_clear_turn = F.max(
        F.when(F.col("is_reached"), F.array_max("clearing_turns"))
    ).over(conv_window)
    return progress.withColumn("opened", last_clear_turn).drop("clearing_turns")


def _annotate_events(slices: DataFrame) -> DataFrame:
    """Return the non-obsolete events with `epoch`, `is_ready` and `was_ready` columns."""
    joined = slices.join(
        Lookup(_with_slice_progress(slices), ["conv_id", SLICE_COLUMN]).side,
        ["conv_id", SLICE_COLUMN],
    )
    n_clears = F.array_size(
        F.filter("clearing_turns", lambda turn: turn <= F.col("turn"))
    )
    return joined.select("*", F.inline("events")).withColumns(
        {
            "epoch": (F.col("clears_before") + n_clears).cast("int"),
            "is_ready": F.expr("is_reached AND turn < ready_until"),
            "was_ready": F.expr("was_reached AND turn < was_ready_until"),
        }
    )


def _get_new_state_rows(events: DataFrame) -> DataFrame:
    """Return the rows to append to state: new events that are still needed, and new epoch starts."""
    is_epoch_start = F.col("turn").eqNullSafe(F.col("opened"))
    is_needed = F.col("is_new") & (F.col("turn") >= F.zeroifnull("opened"))
    epoch = F.when(is_epoch_start, F.col("epoch")).alias("epoch")
    new_rows = events.filter(is_needed | (is_epoch_start & F.col("is_plain")))
    return new_rows.select("conv_id", "turn", "role", "text", "clears", epoch)
