"""Search and aggregate the saved listing sheet, which stores values as display strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import display
from gleanery.functions.text import stamped_date
from gleanery.operators.partitioning import repartition_scan
from gleanery.operators.ranking import first_per_key
from gleanery.operators.search import filter_rows
from gleanery.operators.statistics import describe_groups
from gleanery.sources import storage
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path

# Maps each parsed field to its source column in the sheet and its parser.
FIELD_PARSERS = {
    "rent_yen": ("rent", display.yen),
    "admin_fee_yen": ("admin_fee", display.yen),
    "deposit_yen": ("deposit", display.yen),
    "key_money_yen": ("key_money", display.yen),
    "area_m2": ("floor_area", display.square_metres),
    "age_years": ("building_age", display.age_years),
    "station": ("station_walk", display.station),
    "walk_minutes": ("station_walk", display.walk_minutes),
}
FAMILY_LAYOUTS = ("3DK", "3LDK", "4K", "4DK", "4LDK", "5K以上")


def reading(name: str) -> Column:
    """Parse the named `FIELD_PARSERS` field from its source column; null if parsing fails."""
    source_column, parse = FIELD_PARSERS[name]
    return parse(F.col(source_column)).alias(name)


def get_latest_room_rows(
    sheet: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` from the latest (topmost) row for each room and optional `per` group."""
    keys = ["detail_url", *per]
    rooms = sheet.filter(F.col("detail_url") != "").select(*keys, "sheet_row", *columns)
    return first_per_key(rooms, keys, ["sheet_row"])


def listing_numeric_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse each sheet row's display strings into yen, square metres, years and minutes.

    Writes `values`, plus `unreadable_cells.json` with the null count per column after parsing.
    """
    output = output or new_scratch_path(spark, "listing_numeric_values")
    sheet = repartition_scan(read_table(spark, source, "listing_sheet"))
    parsed = sheet.select("sheet_row", *map(reading, FIELD_PARSERS))
    field_by_column = {column: field for field, (column, _) in FIELD_PARSERS.items()}
    null_counts = [
        F.count_if(F.isnull(field)).alias(column)
        for column, field in field_by_column.items()
    ]
    null_metrics = Observation()
    saved = write_table(parsed.observe(null_metrics, *null_counts), f"{output}/values")
    storage.write_json(spark, f"{output}/unreadable_cells.json", null_metrics.get)
    return saved


def listing_search(
    spark: SparkSession,
    source: str,
    *,
    min_monthly_yen: int | None = 0,
    max_monthly_yen: int | None = 100_000,
    max_walk_minutes: int | None = 15,
    min_area_m2: float | None = 45,
    max_area_m2: float | None = None,
    layouts: Sequence[str] = FAMILY_LAYOUTS,
) -> DataFrame:
    """Return rooms whose latest row is within the inclusive bounds and matches one of `layouts`.

    The monthly cost is the rent plus the administration fee.
    """
    columns = ["address", "layout", "rent", "admin_fee", "floor_area", "station_walk"]
    rooms = get_latest_room_rows(
        read_table(spark, source, "listing_sheet"), columns
    ).select(
        "detail_url",
        "address",
        "layout",
        (reading("rent_yen") + reading("admin_fee_yen")).alias("monthly_yen"),
        reading("area_m2"),
        reading("walk_minutes"),
    )
    bounds = {
        "monthly_yen": (min_monthly_yen, max_monthly_yen),
        "walk_minutes": (None, max_walk_minutes),
        "area_m2": (min_area_m2, max_area_m2),
    }
    return filter_rows(rooms, bounds, {"layout": layouts})


def listing_rent_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Compute median rent and rent per square metre by station and run, over deduplicated rooms."""
    sheet = read_table(spark, source, "listing_sheet")
    dated_sheet = sheet.withColumn("run_date", stamped_date(F.col("updated_on")))
    rooms = get_latest_room_rows(
        dated_sheet, ["station_walk", "rent", "floor_area"], per=["run_date"]
    )
    parsed = rooms.select("run_date", *map(reading, ["station", "rent_yen", "area_m2"]))
    valid_rooms = parsed.dropna().filter(F.col("area_m2") > 0)
    sums = {
        "total_rent": F.col("rent_yen").cast("double"),
        "total_area": F.col("area_m2"),
    }
    return describe_groups(
        valid_rooms, ["station", "run_date"], "rent_yen", sums
    ).select(
        "station",
        "run_date",
        F.col("n").alias("n_rooms"),
        F.col("p50").alias("median_rent"),
        (F.col("total_rent") / F.col("total_area")).alias("rent_per_m2"),
    )
