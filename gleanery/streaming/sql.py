"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from gleanery.plans.adverts.sql import classifier_ctes
from gleanery.plans.chat.sql import EVENTS_CTE
from gleanery.plans.forms.sql import POSTAL_LOOKUP, PURCHASE_TOTALS
from gleanery.plans.products.sql import ITEMS_CTES
from gleanery.plans.social.sql import HOME_TIMELINES
from gleanery.plans.web.sql import CHECKED_RESPONSES_CTE

KEYWORD_STATISTICS = f"""
WITH {ITEMS_CTES}
SELECT search_term, count(*) AS n_items, count(*) FILTER (WHERE review_count > 20) AS n_reviewed,
    avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
    max(price) AS max_price
FROM items WHERE search_term IS NOT NULL GROUP BY search_term
"""

HOURLY_HEALTH = f"""
WITH {CHECKED_RESPONSES_CTE}
SELECT service, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_requests,
    count(*) - count(status) AS n_no_answer, count(*) FILTER (WHERE status <> 200) AS n_http_error,
    count(*) FILTER (WHERE status = 200 AND doc IS NULL) AS n_bad_json, count(doc) AS n_usable
FROM checked GROUP BY 1, 2
"""

FORM_ANSWERS = f"""
SELECT submit_id, 'postal' AS form, address AS answer FROM ({POSTAL_LOOKUP})
UNION ALL SELECT submit_id, 'purchase', label FROM ({PURCHASE_TOTALS})
"""

TIMELINE_LISTS = f"""
SELECT reader_id, list(post_id ORDER BY position) AS post_ids, max(created_at) AS newest_at
FROM ({HOME_TIMELINES}) GROUP BY reader_id
"""

GAPLESS_CONTEXTS = f"""
WITH {EVENTS_CTE.format(condition="turn >= 0")}
SELECT conv_id, turn, epoch, CAST(len(messages) AS INT) AS n_messages, messages
FROM contexts WHERE speaker = 'user' AND place = turn
"""

_ALL_LABELLED_CTES = classifier_ctes(
    "SELECT 0 AS trial, * FROM usable",
    "SELECT 0 AS trial, * FROM ad_viewers WHERE isfinite(age) AND isfinite(salary)",
)

VIEWER_SCORES = f"""
WITH {_ALL_LABELLED_CTES}
SELECT viewer_id, predicted, probability
FROM ad_viewers LEFT JOIN predictions USING (viewer_id) WHERE purchased IS NULL
"""

SPECIES_MODEL = """
WITH cells AS (
    SELECT species,
        unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS x
    FROM flower_samples
    WHERE species IS NOT NULL AND isfinite(sepal_length) AND isfinite(sepal_width)
        AND isfinite(petal_length) AND isfinite(petal_width)
)
SELECT species, feature, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior, avg(x) AS mean,
    var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM cells GROUP BY feature))
        AS variance
FROM cells GROUP BY species, feature
"""
