"""DuckDB SQL equivalents of the map plans."""

from gleanery.plans.sql import json_number, json_string, service_ctes

RESPONSES_CTES = service_ctes("route", "$.routes")

VERTICES_CTES = f"""{RESPONSES_CTES},
    routes AS (
        SELECT response_id, {json_string("doc", "$.routes[0].geometry")} AS encoded,
            {json_number("doc", "$.routes[0].summary.distance")} AS stated_m
        FROM usable WHERE regexp_full_match(encoded, '(([_-~]{{0,6}}[?-^]){{2}})+')
    ),
    numbers AS (
        SELECT response_id, generate_subscripts(texts, 1) - 1 AS place, unnest([
            list_sum([((ascii(t[i + 1]) - 63) & 31)::BIGINT << (5 * i) FOR i IN range(length(t))])
            FOR t IN texts]) AS bits
        FROM (SELECT *, regexp_extract_all(encoded, '[_-~]*[?-^]') AS texts FROM routes)
    ),
    vertices AS (
        SELECT response_id, CAST(place // 2 AS INT) AS seq,
            max(degrees) FILTER (WHERE place % 2 = 0) AS lat,
            max(degrees) FILTER (WHERE place % 2 = 1) AS lon
        FROM (
            SELECT *, sum(CASE WHEN bits % 2 = 0 THEN bits // 2 ELSE -(bits + 1) // 2 END)
                OVER (PARTITION BY response_id, place % 2 ORDER BY place) / 100000 AS degrees
            FROM numbers
        ) GROUP BY 1, 2
    )"""


def _haversine_metres_sql(a: str, b: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(least(1, abs(sin(radians({a}.lat - {b}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
            * sin(radians({a}.lon - {b}.lon) / 2) ** 2))))"""


_VALID_COORDINATES = (
    "isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
)

ROUTE_SUMMARIES = f"""
WITH {RESPONSES_CTES}
SELECT response_id, CAST(coalesce(len(elements), 0) AS INT) AS n_routes,
    {json_number("doc", "$.routes[0].summary.distance")} AS distance_m,
    {json_number("doc", "$.routes[0].summary.duration")} AS duration_s
FROM usable
"""

ROUTE_VERTICES = f"WITH {VERTICES_CTES} SELECT * FROM vertices"

ROUTE_LENGTHS = f"""
WITH {VERTICES_CTES}
SELECT routes.response_id, CAST(count(*) AS INT) AS n_vertices,
    sum({_haversine_metres_sql("a", "b")}) AS length_m,
    stated_m, stated_m / nullif(length_m, 0) AS ratio
FROM routes JOIN vertices a USING (response_id)
    JOIN vertices b ON a.response_id = b.response_id AND b.seq = greatest(a.seq - 1, 0)
GROUP BY routes.response_id, stated_m
"""

MARKERS_ALONG_ROUTES = f"""
WITH {VERTICES_CTES},
    near AS (
        SELECT response_id, seq, point_id
        FROM (SELECT * FROM vertices WHERE {_VALID_COORDINATES}) v
            JOIN (SELECT * FROM map_points WHERE {_VALID_COORDINATES}) p
            ON p.lat BETWEEN v.lat - 0.001 AND v.lat + 0.001
        WHERE {_haversine_metres_sql("v", "p")} <= 100
    )
SELECT response_id, count(DISTINCT point_id) AS n_markers, min(seq) AS first_seq,
    max(seq) AS last_seq
FROM routes LEFT JOIN near USING (response_id) GROUP BY response_id
"""

GRID_CLUSTERS = f"""
SELECT CAST(zoom AS INT) AS zoom, CAST(floor(w * (lon + 180) / 360 / 80) AS BIGINT) AS cell_x,
    CAST(floor(w * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2 / 80) AS BIGINT) AS cell_y,
    count(*) AS n_points, avg(lat) AS lat, avg(lon) AS lon,
    CASE WHEN count(*) = 1 THEN min(pref_name) END AS label
FROM (
    SELECT *, 256 * 2 ** zoom AS w, radians(greatest(-85.0511, least(85.0511, lat))) AS phi
    FROM (SELECT *, unnest(range(19)) AS zoom FROM map_points WHERE {_VALID_COORDINATES})
) GROUP BY 1, 2, 3
"""
