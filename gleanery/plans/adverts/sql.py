"""DuckDB SQL reference queries for the advert classifier."""

USABLE_CTE = """
    usable AS (
        SELECT *, row_number() OVER (ORDER BY md5('0:' || viewer_id)) - 1 AS place,
            place < ceil(count(*) OVER () / 4) AS is_test
        FROM ad_viewers WHERE isfinite(age) AND isfinite(salary) AND purchased IS NOT NULL
    )"""


def classifier_ctes(training_query: str, scoring_query: str) -> str:
    """Build the `scaled`, `model` and `predictions` CTEs. Both queries must return `trial`."""
    return f"""{USABLE_CTE},
    cells AS (
        SELECT trial, trains, viewer_id, purchased, unnest(['age', 'salary']) AS feature,
            unnest([age, salary]) AS x
        FROM (SELECT *, true AS trains FROM ({training_query}) UNION ALL BY NAME
            SELECT *, false AS trains FROM ({scoring_query}))
    ),
    scaled AS (
        SELECT *, (x - centre) / deviation AS z FROM cells JOIN (
            SELECT trial, feature, avg(x) AS centre,
                CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
            FROM cells WHERE trains GROUP BY ALL
        ) USING (trial, feature)
    ),
    model AS (
        SELECT trial, purchased AS label, feature, count(*) AS n_rows,
            count(*) / sum(count(*)) OVER (PARTITION BY trial, feature) AS prior,
            avg(z) AS mean, var_pop(z) + 1e-9 AS variance
        FROM scaled WHERE trains GROUP BY trial, purchased, feature
    ),
    scores AS (
        SELECT trial, viewer_id, purchased, label,
            ln(max(prior)) - sum(ln(2 * pi() * variance) + (z - mean) ** 2 / variance) / 2 AS score
        FROM scaled JOIN model USING (trial, feature) WHERE NOT trains GROUP BY ALL
    ),
    predictions AS (
        SELECT trial, viewer_id, first(label ORDER BY score DESC, label) AS predicted,
            purchased AS actual, 1 / sum(exp(score - best)) AS probability
        FROM (SELECT *, max(score) OVER (PARTITION BY trial, viewer_id) AS best FROM scores)
        GROUP BY ALL
    )"""


HOLDOUT_CTES = classifier_ctes(
    "SELECT 0 AS trial, * FROM usable WHERE NOT is_test",
    "SELECT 0 AS trial, * FROM usable WHERE is_test",
)

TEST_PREDICTIONS = (
    f"WITH {HOLDOUT_CTES} SELECT viewer_id, predicted, actual FROM predictions"
)

MODEL_TABLE = f"WITH {HOLDOUT_CTES} SELECT * EXCLUDE (trial) FROM model"

SCALED_VIEWERS = f"""
WITH {HOLDOUT_CTES}
SELECT viewer_id, NOT trains AS is_test,
    max(z) FILTER (WHERE feature = 'age') AS age_z,
    max(z) FILTER (WHERE feature = 'salary') AS salary_z,
    max(x) FILTER (WHERE feature = 'age') AS age_back,
    max(x) FILTER (WHERE feature = 'salary') AS salary_back
FROM scaled GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
WITH {HOLDOUT_CTES},
    labels(label) AS (SELECT actual FROM predictions UNION SELECT predicted FROM predictions)
SELECT a.label AS actual, p.label AS predicted,
    (SELECT count(*) FROM predictions t WHERE t.actual = a.label AND t.predicted = p.label)
        AS n_rows,
    (SELECT avg(CAST(t.actual = t.predicted AS INT)) FROM predictions t) AS accuracy
FROM labels a, labels p
"""

_FOLD_CTES = classifier_ctes(
    "SELECT * FROM (SELECT unnest(range(5)) AS trial, * FROM usable) WHERE place % 5 <> trial",
    "SELECT place % 5 AS trial, * FROM usable",
)

FOLD_ACCURACIES = f"""
WITH {_FOLD_CTES}
SELECT *, avg(accuracy) OVER () AS mean_accuracy
FROM (
    SELECT CAST(trial AS INT) AS fold, count(*) AS n_test,
        count(*) FILTER (WHERE actual = predicted) AS n_correct, n_correct / n_test AS accuracy
    FROM predictions GROUP BY trial
)
"""
