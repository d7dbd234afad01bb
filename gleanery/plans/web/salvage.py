"""Recovery of individual records from responses that cannot be parsed in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import MAX_STRING_CHARS
from gleanery.operators.json_arrays import CUT_OFF, WHOLE, split_array
from gleanery.operators.partitioning import repartition_scan
from gleanery.session import run_concurrently
from gleanery.sources.responses import SERVICES
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path, stage


def response_record_salvage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_record_chars: int = MAX_STRING_CHARS,
) -> DataFrame:
    """Split every HTTP 200 response into records, preserving their raw text.

    A truncated body yields its complete records, flagged with `body_cut`. Records are written to
    `records`, partitioned by service. A record longer than `max_record_chars` keeps its row there,
    but its text is moved to `quarantine`. `damaged_bodies` lists the bodies that are `cut_off` or
    `invalid`, with the number of records recovered from each.
    """
    output = output or new_scratch_path(spark, "response_record_salvage")
    service = F.col("service")
    responses = read_table(spark, source, "api_responses").filter(
        (F.col("status") == 200) & service.isin(list(SERVICES))
    )
    paths = [
        F.when(
            service == name,
            F.lit(svc.records_path.split(".")[1:]).cast("array<string>"),
        )
        for name, svc in SERVICES.items()
    ]
    split = repartition_scan(responses).withColumn(
        "split", split_array(F.col("body"), F.coalesce(*paths))
    )
    bodies = split.select("response_id", "service", "split.*").dropDuplicates(
        ["response_id"]
    )
    n_records = F.array_size("elements").alias("n_records")
    exploded = bodies.select(
        "*", n_records, F.posexplode_outer("elements").alias("pos", "record")
    )
    rows = stage(
        exploded.drop("elements").withColumn(
            "n_chars", F.length("record").cast("bigint")
        )
    )

    within_limit = F.col("n_chars") <= max_record_chars
    records = rows.dropna(subset="pos").select(
        *("response_id", "pos", "service"),
        F.when(within_limit, F.col("record")).alias("record"),
        "n_chars",
        (F.col("state") == CUT_OFF).alias("body_cut"),
    )
    oversized = rows.filter(~within_limit).select(
        "response_id", "pos", "service", "record"
    )
    malformed = rows.filter((F.col("state") != WHOLE) & (F.zeroifnull("pos") == 0))
    malformed = malformed.selectExpr(
        "response_id", "service", "state AS reason", "n_records"
    )
    saved, *_ = run_concurrently(
        spark,
        lambda: write_table(records, f"{output}/records", partition_by=["service"]),
        lambda: write_table(oversized, f"{output}/quarantine"),
        lambda: write_table(malformed, f"{output}/damaged_bodies"),
    )
    return saved
