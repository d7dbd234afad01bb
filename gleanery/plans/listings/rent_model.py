"""Predict a room's expected rent with a model trained on the saved listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.ml.features import prepare_labelled_examples
from gleanery.ml.forest import Forest, ForestSettings
from gleanery.ml.splitting import with_test_flag
from gleanery.operators.ranking import last_per_key
from gleanery.plans.listings.analysis import (
    FIELD_PARSERS,
    get_latest_room_rows,
    reading,
)
from gleanery.plans.listings.history import OBSERVATION_ORDER
from gleanery.plans.listings.scraping import explode_rooms, scrape_pages
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path, stage

# Deposit and key money are multiples of the rent, so they are excluded to avoid target leakage.
FEATURES = ("area_m2", "age_years", "walk_minutes")
NUMERIC_COLUMNS = ("rent_yen", *FEATURES)
SOURCE_COLUMNS = [FIELD_PARSERS[name][0] for name in NUMERIC_COLUMNS]
TREES = 100
SEED = 77


def build_examples(rooms: DataFrame, *columns: str) -> DataFrame:
    """Build labelled examples from rooms whose rent and features all parse, retaining `columns`."""
    parsed = stage(rooms.select("detail_url", *columns, *map(reading, NUMERIC_COLUMNS)))
    return prepare_labelled_examples(parsed, "detail_url", FEATURES, "rent_yen")


def read_sheet_examples(spark: SparkSession, source: str) -> DataFrame:
    """Read each room's latest sheet row as a labelled example."""
    return build_examples(
        get_latest_room_rows(read_table(spark, source, "listing_sheet"), SOURCE_COLUMNS)
    )


def fit_rent_forest(examples: DataFrame, trees: int, seed: int) -> Forest:
    """Fit a random forest with a minimum leaf size, since identical rooms can differ in rent."""
    settings = ForestSettings(
        trees, seed, max_depth=10, min_leaf_share=0.004, features_per_split="all"
    )
    return Forest.regressor(examples, "rent_yen", settings)


def listing_rent_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_fraction: float = 0.2,
    seed: int = SEED,
    trees: int = TREES,
) -> DataFrame:
    """Fit a random forest on area, building age and walk time, and predict rent for the test set.

    Writes the `model`, its `predictions`, and `errors`, which compares its mean absolute error
    with a baseline that always predicts the training mean.
    """
    output = output or new_scratch_path(spark, "listing_rent_forest")
    examples = with_test_flag(
        read_sheet_examples(spark, source), "detail_url", test_fraction, seed
    )
    training = examples.filter("NOT is_test")
    forest = fit_rent_forest(training, trees, seed)
    forest.save(spark, f"{output}/model")

    min_rent, mean_rent, max_rent = training.agg(
        F.min("rent_yen"), F.avg("rent_yen"), F.max("rent_yen")
    ).first()
    # Clamp to the training range, since floating-point averaging can fall just outside it.
    clamped_rent = F.greatest(
        F.least("predicted", F.lit(max_rent)), F.lit(min_rent)
    ).alias("predicted_yen")
    predictions = forest.predict(examples.filter("is_test")).select(
        "detail_url", "rent_yen", clamped_rent
    )
    saved = write_table(predictions, f"{output}/predictions")
    metrics = saved.agg(
        F.avg(F.abs(F.col("rent_yen") - F.col("predicted_yen"))).alias("forest_mae"),
        F.avg(F.abs(F.col("rent_yen") - F.lit(mean_rent))).alias("training_mean_mae"),
    )
    write_table(metrics, f"{output}/errors")
    return saved


def listing_offer_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compare each scraped room's latest rent with its predicted rent, and write `ratings`.

    A `ratio` well below 1 indicates an underpriced room. Loads the forest from `model` if given,
    otherwise fits one on the full sheet. Rooms with an unparseable rent or feature are dropped.
    """
    output = output or new_scratch_path(spark, "listing_offer_ratings")
    if model:
        forest = Forest.load(spark, model)
    else:
        forest = fit_rent_forest(read_sheet_examples(spark, source), TREES, SEED)
    pages = read_table(spark, source, "listing_pages")
    observations = explode_rooms(scrape_pages(pages, [*SOURCE_COLUMNS, "link"])).dropna(
        subset="detail_url"
    )
    offers = build_examples(
        last_per_key(observations, ["detail_url"], OBSERVATION_ORDER), "run_date"
    )
    ratings = forest.predict(offers).select(
        "detail_url",
        "run_date",
        "rent_yen",
        F.col("predicted").alias("usual_yen"),
        F.try_divide("rent_yen", "predicted").alias("ratio"),
    )
    return write_table(ratings, f"{output}/ratings")
