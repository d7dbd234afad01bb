"""DuckDB SQL equivalents of the restaurant jobs."""

from gleanery.plans.sql import json_string, qualify_latest, service_ctes

RESTAURANTS_CTES = f"""{service_ctes("restaurant", "$.results.shop")},
    sightings AS (
        SELECT response_id, fetched_at, search_term, pos,
            {json_string("record", "$.id")} AS restaurant_id,
            {json_string("record", "$.name")} AS name,
            {json_string("record", "$.address")} AS address,
            {json_string("record", "$.wifi")} AS wifi
        FROM records
    ),
    restaurants AS (
        SELECT * FROM sightings WHERE restaurant_id IS NOT NULL {qualify_latest("restaurant_id")}
    )"""

RESTAURANT_EXPORT = f"""
WITH {RESTAURANTS_CTES}
SELECT nullif(name, '') AS name, nullif(address, '') AS address, nullif(wifi, '') AS wifi
FROM sightings WHERE search_term = '沖縄'
"""

RESTAURANT_KEYWORD_MATCHES = f"""
WITH {RESTAURANTS_CTES},
    keywords AS (
        SELECT DISTINCT search_term AS keyword FROM api_responses
        WHERE service = 'restaurant' AND search_term <> ''
    )
SELECT keyword, restaurant_id, name, coalesce(contains(name, keyword), false) AS in_name,
    coalesce(contains(address, keyword), false) AS in_address
FROM restaurants JOIN keywords ON contains(name, keyword) OR contains(address, keyword)
"""

WIFI_BY_PREFECTURE = f"""
WITH {RESTAURANTS_CTES}
SELECT coalesce(nullif(regexp_extract(address, '(?s)^(..[都道府県]|...県)'), ''), 'unknown')
        AS prefecture,
    count(*) AS n_restaurants,
    count(*) FILTER (WHERE wifi = 'あり') AS n_yes,
    count(*) FILTER (WHERE wifi = 'なし') AS n_no,
    count(*) FILTER (WHERE wifi = '未確認') AS n_unconfirmed,
    n_restaurants - n_yes - n_no - n_unconfirmed AS n_other,
    n_yes / n_restaurants AS wifi_share
FROM restaurants GROUP BY 1
"""
