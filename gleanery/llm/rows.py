"""Row-level helpers shared by the corpus operators.

The caller's columns pass through an operator packed into one struct, so their names cannot
collide with the operator's intermediate columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gleanery.operators.ranking import top_per_key
from gleanery.sources.workspace import stage

PASSTHROUGH_COLUMN = "carried"


def pack_passthrough(df: DataFrame, keep: Sequence[str] | None = None) -> Column:
    """Pack the `keep` columns (all by default) into the `PASSTHROUGH_COLUMN` struct."""
    names = df.columns if keep is None else keep
    return F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in names]).alias(
        PASSTHROUGH_COLUMN
    )


def unpack_passthrough(df: DataFrame) -> DataFrame:
    """Select passthrough columns, then result columns, which take precedence on a name conflict."""
    result_cols = [name for name in df.columns if name != PASSTHROUGH_COLUMN]
    overridden = {name.lower() for name in result_cols}
    names = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in overridden
    ]
    return df.select(
        *[F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in names], *result_cols
    )


def document_key() -> Column:
    """Build a composite key that handles duplicate and null ids. It sorts by id, nulls last."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the stored key's type exactly so that joins need no cast and preserve partitioning.
    return key.cast(
        "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias("document")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row of `document` and `PASSTHROUGH_COLUMN` per distinct id and text.

    Rows are partially deduplicated before the shuffle. The output is partitioned by `document`,
    so a subsequent join on that key needs no further shuffle.
    """
    keyed_df = docs.select(document_key(), pack_passthrough(docs))
    non_text_cols = [name for name in docs.columns if name != "text"]
    tie_breaker = F.to_json(
        F.struct(*[F.col(PASSTHROUGH_COLUMN)[name] for name in non_text_cols])
    )
    return top_per_key(keyed_df, ["document"], [tie_breaker], 1).select(
        "document", PASSTHROUGH_COLUMN
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash `seed` and `columns` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def stage_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage `df` and count the rows matching `condition` (all by default) in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    staged_df = stage(df.observe(observation, count_expr.alias("rows")))
    return staged_df, observation.get["rows"]
