"""Track the history of scrape runs and of the sheet in which users mark and annotate rooms."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.functions.display import yen
from gleanery.functions.text import typed_boolean
from gleanery.operators.ordering import with_row_number
from gleanery.operators.ranking import last_per_key
from gleanery.operators.upsert import merge_loads
from gleanery.plans.listings.scraping import (
    SHEET_HEADERS,
    SITE_ORIGIN,
    explode_rooms,
    in_sheet_form,
    scrape_pages,
)
from gleanery.plans.listings.sheet import get_sheet_log
from gleanery.session import run_concurrently
from gleanery.sources import storage
from gleanery.sources.sinks import replace_partitions, write_table
from gleanery.sources.tables import (
    SCHEMAS,
    create_local_table,
    read_parquet_or_empty,
    read_table,
    resolve_table_path,
)
from gleanery.sources.versions import MergedTable
from gleanery.sources.workspace import new_scratch_path

# Holds consecutive row numbers within each saved run and within the sheet.
POSITION_COLUMN = "_position"
RUN_SCHEMA = ", ".join(
    ["run_date date", "page_id bigint", "room_pos int", f"{POSITION_COLUMN} bigint"]
    + [
        f"{name} {'boolean' if name == 'favorite' else 'string'}"
        for name in SHEET_HEADERS
    ]
)
# Sorting by these columns puts a room's latest observation last.
OBSERVATION_ORDER = ("run_date", "fetched_at", "page_id", "room_pos")
CURRENT_FIELDS = ("address", "rent", "layout")


def listing_history_update(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: str | None = None,
    origin: str = SITE_ORIGIN,
) -> DataFrame:
    """Load the `run_date` run (default: all runs) into `output` and return the updated history.

    Each run is a partition of `runs`, swapped in only once it is complete. A retry overwrites only
    that partition, even if it yields no rooms. If `source` has a sheet, its current state is diffed
    against the saved version, and only the changed rows are written to `sheet_changes`.
    """
    output = output or new_scratch_path(spark, "listing_history_update")
    pages = read_table(spark, source, "listing_pages")
    if run_date:
        pages = pages.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    rooms = in_sheet_form(
        explode_rooms(scrape_pages(pages).dropDuplicates(["page_id"]), origin)
    )

    def save_sheet() -> DataFrame:
        path = resolve_table_path(source, "listing_sheet")
        if path != resolve_table_path(source, "listing_pages") and storage.exists(
            spark, path
        ):
            get_sheet_log(spark, output).save(spark.read.parquet(path))
        return _read_numbered_sheet(spark, output)

    def save_runs() -> DataFrame:
        numbered = with_row_number(
            rooms, ["run_date", "page_id", "room_pos"], POSITION_COLUMN
        )
        replace_partitions(
            numbered.observe(write_metrics, run_dates), f"{output}/runs", ["run_date"]
        )
        return numbered

    # There is at most one run per day, which bounds the size of the collected date lists.
    write_metrics = Observation()
    run_dates = F.collect_set(F.col("run_date").cast("string")).alias("dates")
    input_metrics, sheet, saved_runs = run_concurrently(
        spark, pages.agg(run_dates).first, save_sheet, save_runs
    )
    for date in set(input_metrics.dates) - set(write_metrics.get["dates"]):
        write_table(
            saved_runs.drop("run_date").limit(0), f"{output}/runs/run_date={date}"
        )
    return _prepend_runs(sheet, output)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Read all saved rows, numbered from 0, with the latest run first and the sheet last.

    Columns are matched by name. User-added sheet columns are preserved and are null for scraped
    rooms. Returns an empty DataFrame if the history does not exist yet.
    """
    return _prepend_runs(_read_numbered_sheet(spark, history), history)


def _read_numbered_sheet(spark: SparkSession, history: str) -> DataFrame:
    empty_sheet = create_local_table(spark, [], SCHEMAS["listing_sheet"])
    sheet_log = get_sheet_log(spark, history)
    if sheet_log.version() < 0:
        return empty_sheet
    return empty_sheet.unionByName(
        sheet_log.read(position=POSITION_COLUMN), allowMissingColumns=True
    )


def _prepend_runs(sheet: DataFrame, history: str) -> DataFrame:
    """Prepend the saved runs to `sheet`, offsetting their stored positions to avoid re-sorting."""
    rows = read_parquet_or_empty(
        sheet.sparkSession, f"{history}/runs", RUN_SCHEMA
    ).unionByName(
        sheet.withColumn("favorite", typed_boolean(F.col("favorite"))),
        allowMissingColumns=True,
    )
    partition_key = F.coalesce(F.col("run_date").cast("string"), F.lit(""))
    partition_stats = (
        rows.groupBy(partition_key).agg(F.min(POSITION_COLUMN), F.count("*")).collect()
    )
    offsets, preceding_rows = [], 0
    for partition, min_position, row_count in sorted(partition_stats, reverse=True):
        offsets += [F.lit(partition), F.lit(preceding_rows - min_position)]
        preceding_rows += row_count
    row_no = (
        F.col(POSITION_COLUMN)
        + F.create_map(*offsets).cast("map<string, bigint>")[partition_key]
    )
    order_columns = ["run_date", "page_id", "room_pos", "sheet_row", POSITION_COLUMN]
    return rows.select(
        row_no.alias("row_no"),
        *[f"`{name}`" for name in rows.drop(*order_columns).columns],
    )


def listing_run_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compare each run with the previous one to find new rooms, removed rooms and rent changes."""
    pages = read_table(spark, source, "listing_pages").filter(F.col("status") == 200)
    # There is at most one run per day, which bounds both this list and each room's window.
    dates = sorted(pages.agg(F.collect_set("run_date")).first()[0])
    adjacent_dates = zip(dates, [None, *dates], [*dates[1:], None])
    runs = create_local_table(
        spark, adjacent_dates, "run_date date, previous_run date, next_run date"
    )

    observations = explode_rooms(scrape_pages(pages, ["rent", "link"])).dropna(
        subset="detail_url"
    )
    rooms = last_per_key(observations, ["detail_url", "run_date"], OBSERVATION_ORDER)
    room_window = Window.partitionBy("detail_url").orderBy("run_date")
    compared = (
        rooms.withColumn("rent", yen(F.col("rent")))
        .join(F.broadcast(runs), "run_date")
        .withColumns(
            {
                "was_listed": F.lag("run_date")
                .over(room_window)
                .eqNullSafe(F.col("previous_run")),
                "stays_listed": F.lead("run_date")
                .over(room_window)
                .eqNullSafe(F.col("next_run")),
                "earlier_rent": F.lag("rent").over(room_window),
            }
        )
    )
    rent = F.col("rent")
    previous_rent = F.col("earlier_rent")
    null_rent = F.lit(None).cast("bigint")
    changes = F.array(
        F.when(
            ~F.col("was_listed"), _change_struct("run_date", "new", null_rent, rent)
        ).when(
            previous_rent != rent,
            _change_struct("run_date", "rent", previous_rent, rent),
        ),
        F.when(
            ~F.col("stays_listed"), _change_struct("next_run", "gone", rent, null_rent)
        ),
    )
    change_events = compared.select("detail_url", F.inline(changes)).dropna(
        subset="change"
    )
    return change_events.select(
        "run_date", "detail_url", "change", "old_rent", "new_rent"
    )


def _change_struct(
    date_column: str, kind: str, old_rent: Column, new_rent: Column
) -> Column:
    return F.struct(
        F.col(date_column).alias("run_date"),
        F.lit(kind).alias("change"),
        old_rent.alias("old_rent"),
        new_rent.alias("new_rent"),
    )


def merge_rooms(rows: DataFrame) -> DataFrame:
    """Return each room's latest observation (or top sheet row if none) with its user annotations."""
    precedence = F.struct("sighting", F.bitwise_not("sheet_row"))
    merged = rows.groupBy("detail_url").agg(
        F.max_by(F.struct(*CURRENT_FIELDS, "sighting", "sheet_row"), precedence).alias(
            "shown"
        ),
        F.bool_or("favorite").alias("favorite"),
        F.min("note").alias("note"),
    )
    return merged.select("detail_url", "shown.*", "favorite", "note")


def listing_favorites_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain one current row per room in `rooms`, preserving favourites and memos across scrapes.

    The sheet is committed first and is the source of truth for user annotations. The scraped rooms
    are then upserted.
    """
    output = output or new_scratch_path(spark, "listing_favorites_merge")
    pages = read_table(spark, source, "listing_pages")
    scraped = explode_rooms(scrape_pages(pages, [*CURRENT_FIELDS, "link"])).select(
        "detail_url", *CURRENT_FIELDS, F.struct(*OBSERVATION_ORDER).alias("sighting")
    )
    sheet = read_table(spark, source, "listing_sheet").select(
        "detail_url",
        *CURRENT_FIELDS,
        "sheet_row",
        typed_boolean(F.col("favorite")).alias("favorite"),
        F.when(F.col("memo") != "", F.struct("sheet_row", "memo")).alias("note"),
    )
    schema = sheet.unionByName(scraped, allowMissingColumns=True).schema.toNullable()
    sheet, scraped = (
        rows.filter(F.col("detail_url") != "").to(schema) for rows in (sheet, scraped)
    )

    table = MergedTable(spark, f"{output}/rooms", schema, "detail_url", merge_rooms)
    unannotated = table.read().drop("sheet_row", "favorite", "note").to(schema)
    table.write(merge_rooms(unannotated.unionByName(sheet)))
    return merge_loads(table, [scraped]).select(
        "detail_url",
        *CURRENT_FIELDS,
        F.col("sighting.run_date").alias("last_scraped"),
        F.col("favorite").eqNullSafe(True).alias("favorite"),
        F.col("note.memo").alias("memo"),
    )
