"""DuckDB SQL queries for the web harvesting results."""

from gleanery.plans.sql import (
    json_array,
    json_integer,
    json_string,
    service_ctes,
    valid_json,
)

CHECKED_RESPONSES_CTE = f"""
    checked AS (
        SELECT *,
            CASE service
                WHEN 'product' THEN {json_array("doc", "$.Items")}
                WHEN 'restaurant' THEN {json_array("doc", "$.results.shop")}
                WHEN 'crm' THEN {json_array("doc", "$.records")}
                WHEN 'route' THEN {json_array("doc", "$.routes")}
                WHEN 'postal' THEN {json_array("doc", "$.results")}
                WHEN 'posts' THEN {json_array("doc", "$")}
            END AS elements
        FROM (
            SELECT DISTINCT response_id, service, fetched_at, status,
                CASE WHEN status = 200 THEN {valid_json("body")} END AS doc
            FROM api_responses
        )
    )"""

REQUEST_URLS = """
SELECT DISTINCT response_id,
    CASE WHEN len(pairs) > 0
        THEN endpoint || CASE WHEN contains(endpoint, '?') THEN '&' ELSE '?' END
            || replace(array_to_string(pairs, '&'), '%20', '+')
        ELSE endpoint
    END AS url
FROM (
    SELECT response_id, endpoint,
        [url_encode(p.name) || '=' || url_encode(p.value)
            FOR p IN params IF p.name IS NOT NULL AND p.value IS NOT NULL] AS pairs
    FROM api_responses
)
"""

RESPONSE_OUTCOMES = f"""
WITH {CHECKED_RESPONSES_CTE}
SELECT response_id, service,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json' WHEN elements IS NULL THEN 'no_records' ELSE 'ok'
    END AS outcome,
    CAST(len(elements) AS INT) AS n_records
FROM checked
"""

REQUESTS_TO_RETRY = f"""
SELECT service, url, CASE WHEN outcome NOT IN ('ok', 'no_records') THEN outcome END AS reason,
    fetched_at AS failed_at,
    max(fetched_at) FILTER (WHERE reason IS NULL) OVER same_request AS last_success_at
FROM ({RESPONSE_OUTCOMES}) JOIN ({REQUEST_URLS}) USING (response_id)
    JOIN api_responses USING (response_id, service)
WINDOW same_request AS (PARTITION BY service, url)
QUALIFY row_number() OVER (same_request ORDER BY fetched_at DESC, response_id DESC) = 1
    AND reason IS NOT NULL
"""

HARVEST_ATTEMPTS = f"""
WITH stored AS (
        SELECT service, url, status, CASE WHEN status IS NOT NULL THEN body END AS body,
            coalesce(status = 200 AND json_valid(body), false) AS usable,
            row_number() OVER (same_request ORDER BY fetched_at, response_id) AS nth,
            count(*) OVER same_request AS n_stored
        FROM (SELECT DISTINCT * FROM api_responses) JOIN ({REQUEST_URLS}) USING (response_id)
        WINDOW same_request AS (PARTITION BY service, url)
    )
SELECT service, url, attempt, status, body, usable
FROM stored JOIN (VALUES (1), (2), (3)) attempts(attempt) ON nth = least(attempt, n_stored)
QUALIFY attempt <= min(CASE WHEN usable THEN attempt ELSE 3 END) OVER (PARTITION BY service, url)
"""

RECORD_COLUMNS = f"""
WITH {CHECKED_RESPONSES_CTE},
    objects AS (
        SELECT service, record, count(*) OVER (PARTITION BY service) AS n_records
        FROM (
            SELECT service,
                CASE WHEN service = 'product' THEN item -> '$.Item' ELSE item END AS record
            FROM (SELECT service, unnest(elements) AS item FROM checked)
        ) WHERE json_type(record) = 'OBJECT'
    ),
    entries AS (
        SELECT service, n_records, unnest(json_keys(record)) AS field,
            unnest(json_type(record, '$.*')) AS kind
        FROM objects
    )
SELECT service, field, count(*) FILTER (WHERE kind <> 'NULL') AS n_values,
    count(*) - n_values AS n_null, max(n_records) - count(*) AS n_absent,
    coalesce(array_to_string(list_sort(list(DISTINCT
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
    ) FILTER (WHERE kind <> 'NULL')), ','), '') AS json_types
FROM entries GROUP BY service, field
"""

POST_FEED_TITLES = f"""
WITH {service_ctes("posts", "$")},
    requested AS (
        SELECT response_id, first({json_string("record", "$.title")} ORDER BY pos) AS title
        FROM records WHERE CAST({json_integer("record", "$.id")} AS VARCHAR) = search_term
        GROUP BY response_id
    )
SELECT response_id, CAST(coalesce(len(elements), 0) AS INT) AS n_posts,
    {json_integer("doc", "$[0].id")} AS first_id, {json_string("doc", "$[0].title")} AS first_title,
    title AS requested_title
FROM usable LEFT JOIN requested USING (response_id)
"""

FETCH_OUTCOMES = """
WITH RECURSIVE
    answers AS (
        SELECT url AS asked, status, html,
            CASE WHEN status IN (301, 302, 303, 307, 308) THEN redirect_url END AS target
        FROM listing_pages
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
    ),
    visits(url, final_url, redirects) AS (
        SELECT asked, asked, 0 FROM answers
        UNION ALL
        SELECT url, target, redirects + 1 FROM visits JOIN answers ON asked = final_url
        WHERE target IS NOT NULL AND redirects < 30
    )
SELECT url, final_url, redirects,
    CASE WHEN asked IS NULL THEN 404 WHEN target IS NULL THEN status END AS status,
    CASE WHEN answers.status IS NOT NULL AND target IS NULL THEN CAST(length(html) AS INT) END
        AS body_chars,
    CASE WHEN target IS NOT NULL THEN 'redirects'
        WHEN asked IS NOT NULL AND answers.status IS NULL THEN 'transport' END AS failure
FROM visits LEFT JOIN answers ON asked = final_url
QUALIFY row_number() OVER (PARTITION BY url ORDER BY redirects DESC) = 1
"""
