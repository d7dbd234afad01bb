"""DuckDB SQL reference queries for the form submission jobs."""

from gleanery.plans.sql import json_integer, json_string, service_ctes

POSTAL_LOOKUP = f"""
WITH {service_ctes("postal", "$.results")},
    answers AS (
        SELECT search_term AS zipcode, len(elements) > 0 AS has_result,
            concat({json_string("doc", "$.results[0].address1")},
                {json_string("doc", "$.results[0].address2")},
                {json_string("doc", "$.results[0].address3")}) AS first_address
        FROM usable WHERE {json_integer("doc", "$.status")} = 200
        QUALIFY row_number() OVER (
            PARTITION BY search_term ORDER BY fetched_at DESC, response_id DESC) = 1
    ),
    codes AS (
        SELECT DISTINCT submit_id, concat(number1, number2) AS zipcode
        FROM form_submits WHERE form = 'postal'
    )
SELECT submit_id, zipcode, coalesce(has_result, false) AS found,
    CASE WHEN has_result THEN first_address ELSE '住所の取得に失敗' END AS address
FROM codes LEFT JOIN answers USING (zipcode)
"""

PURCHASE_TOTALS = """
SELECT submit_id,
    CASE WHEN regexp_full_match(typed, '[+-]?[0-9]{1,15}') THEN CAST(typed AS BIGINT) END AS units,
    units * 150 AS total, '金額：' || total AS label
FROM (
    SELECT DISTINCT submit_id,
        translate(trim(quantity, ' ' || chr(12288)), '０１２３４５６７８９', '0123456789') AS typed
    FROM form_submits WHERE form = 'purchase'
)
"""
