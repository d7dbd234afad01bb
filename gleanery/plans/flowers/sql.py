"""DuckDB SQL reference queries for the flower feature preparation jobs."""

TRAIN_TEST_SPLIT = """
SELECT sample_id, species,
    row_number() OVER (ORDER BY md5('77:' || sample_id)) <= ceil(count(*) OVER () / 5) AS is_test
FROM flower_samples
WHERE species IS NOT NULL AND isfinite(sepal_length) AND isfinite(sepal_width)
    AND isfinite(petal_length) AND isfinite(petal_width)
"""

LABEL_CODES = """
SELECT sample_id,
    CASE WHEN color IS NOT NULL
        THEN CAST(dense_rank() OVER (ORDER BY color NULLS LAST) - 1 AS INT) END AS color_code,
    CASE WHEN species IS NOT NULL
        THEN CAST(dense_rank() OVER (ORDER BY species NULLS LAST) - 1 AS INT) END AS species_code
FROM flower_samples
"""

ONE_HOT_FLAGS = """
SELECT sample_id, color,
    [CAST(category IS NOT DISTINCT FROM color AS INT) FOR category IN categories] AS flags
FROM flower_samples, (
    SELECT coalesce(list_sort(list(DISTINCT color)), []) AS categories
    FROM flower_samples WHERE color IS NOT NULL
)
"""

EXPLAINED_VARIANCE = """
WITH cells AS (
    SELECT species,
        unnest(['sample_id', 'sepal_length', 'sepal_width', 'petal_length', 'petal_width'])
            AS candidate,
        unnest([sample_id, sepal_length, sepal_width, petal_length, petal_width]) AS x
    FROM flower_samples WHERE species IS NOT NULL
)
SELECT candidate, count(*) AS n_rows, var_pop(class_mean) / nullif(var_pop(x), 0) AS explained
FROM (
    SELECT *, avg(x) OVER (PARTITION BY candidate, species) AS class_mean
    FROM cells WHERE isfinite(x)
) GROUP BY candidate
"""
