"""Validate and decode encoded polylines, the compact path format returned by routing services.

A polyline is a sequence of alternating latitude and longitude deltas, in units of 0.00001 degrees.
Each character holds five bits of a number, least significant first. A number's lowest bit is its
sign (zigzag encoding).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.partitioning import get_task_count

STEPS_PER_DEGREE = 100_000
MAX_CHARACTERS = 7
NUMBER = f"[_-~]{{0,{MAX_CHARACTERS - 1}}}+[?-^]"


def is_polyline(geometry: Column) -> Column:
    """Check that the text is one or more complete coordinate pairs. Null input returns false."""
    return geometry.isNotNull() & geometry.rlike(rf"\A(?:{NUMBER}{NUMBER})++\z")


def decode_polylines(
    paths: DataFrame, path_id_col: str, geometry_col: str
) -> DataFrame:
    """Explode each valid polyline in `geometry_col` into one `seq`, `lat`, `lon` row per vertex.

    Deltas are summed as integers to avoid floating-point drift on long paths. Each window
    partition holds only the one path decoded from a single input value.
    """
    lat_deltas, lon_deltas = (
        F.regexp_extract_all(geometry_col, F.lit(f"({NUMBER})({NUMBER})"), group).alias(
            name
        )
        for group, name in ((1, "lat"), (2, "lon"))
    )
    other_cols = paths.drop(geometry_col).columns
    axes = ("lat", "lon")
    # Repartition while the paths are still encoded to avoid shuffling the exploded vertices.
    by_path = paths.repartition(get_task_count(paths.sparkSession), path_id_col)
    encoded = by_path.select(
        *other_cols,
        F.posexplode(F.arrays_zip(lat_deltas, lon_deltas)).alias("seq", "step"),
    )
    bits = encoded.select(
        *other_cols,
        "seq",
        *[_decode_bits(F.col("step")[axis]).alias(axis) for axis in axes],
    )
    window = (
        Window.partitionBy(path_id_col)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bits.withColumns(
        {
            axis: F.sum(_zigzag_decode(F.col(axis))).over(window) / STEPS_PER_DEGREE
            for axis in axes
        }
    )


def _decode_bits(encoded: Column, start: int = 1) -> Column:
    """Combine an encoded number's five-bit chunks into an integer, from position `start` on."""
    chunk = (F.ascii(encoded.substr(start, 1)) - 63).bitwiseAND(31).cast("bigint")
    if start == MAX_CHARACTERS:
        return chunk
    return chunk + F.when(
        F.octet_length(encoded) > start, 32 * _decode_bits(encoded, start + 1)
    ).otherwise(0)


def _zigzag_decode(bits: Column) -> Column:
    return F.shiftright(bits, 1).bitwiseXOR(-bits.bitwiseAND(1))
