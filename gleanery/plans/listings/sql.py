"""DuckDB SQL equivalents of the listing sheet plans."""


def _part(column: str, pattern: str, group: int = 1) -> str:
    normalized = f"translate(trim({column}, ' ' || chr(12288)), '０１２３４５６７８９－', '0123456789-')"
    return f"nullif(regexp_extract({normalized}, '^(?:{pattern})$', {group}), '')"


_INTEGER = "([0-9]{1,9})"
_DECIMAL = r"([0-9]{1,9}(?:\.[0-9]{1,4})?)"
_WALK = f"[^/ ]+/([^/ ]+) 歩{_INTEGER}分"


def _parse_yen_sql(column: str) -> str:
    return f"""coalesce(
        CAST(CAST({_part(column, _DECIMAL + "万円")} AS DECIMAL(24, 4)) * 10000 AS BIGINT),
        CAST({_part(column, _INTEGER + "円")} AS BIGINT),
        CASE WHEN {_part(column, "(-)")} IS NOT NULL THEN 0 END)"""


SHEET_CTE = f"""
    sheet AS (
        SELECT *, {_parse_yen_sql("rent")} AS rent_yen, {_parse_yen_sql("admin_fee")} AS admin_fee_yen,
            {_parse_yen_sql("deposit")} AS deposit_yen, {_parse_yen_sql("key_money")} AS key_money_yen,
            CAST({_part("floor_area", _DECIMAL + "m2")} AS DOUBLE) AS area_m2,
            CASE WHEN {_part("building_age", "(新築)")} IS NOT NULL THEN 0
                ELSE CAST({_part("building_age", f"築{_INTEGER}年")} AS INT) END AS age_years,
            {_part("station_walk", _WALK)} AS station,
            CAST({_part("station_walk", _WALK, 2)} AS INT) AS walk_minutes
        FROM listing_sheet
    )"""

NUMERIC_VALUES = f"""
WITH {SHEET_CTE}
SELECT sheet_row, rent_yen, admin_fee_yen, deposit_yen, key_money_yen, area_m2, age_years, station,
    walk_minutes
FROM sheet
"""

SAVED_SEARCH = f"""
WITH {SHEET_CTE}
SELECT detail_url, address, layout, rent_yen + admin_fee_yen AS monthly_yen, area_m2, walk_minutes
FROM sheet
WHERE sheet_row IN (SELECT min(sheet_row) FROM listing_sheet GROUP BY detail_url)
    AND detail_url <> ''
    AND monthly_yen BETWEEN 0 AND 100000 AND walk_minutes <= 15 AND area_m2 >= 45
    AND layout IN ('3DK', '3LDK', '4K', '4DK', '4LDK', '5K以上')
"""

RENT_BY_STATION = f"""
WITH {SHEET_CTE},
    rooms AS (
        SELECT *, CAST(try_strptime(updated_on, '%Y/%m/%d') AS DATE) AS run_date FROM sheet
        WHERE detail_url <> '' AND strftime(run_date, '%Y/%m/%d') = updated_on
        QUALIFY row_number() OVER (PARTITION BY updated_on, detail_url ORDER BY sheet_row) = 1
    )
SELECT station, run_date, count(*) AS n_rooms, median(rent_yen) AS median_rent,
    sum(rent_yen) / sum(area_m2) AS rent_per_m2
FROM rooms WHERE station IS NOT NULL AND rent_yen IS NOT NULL AND area_m2 > 0
GROUP BY station, run_date
"""

HELD_OUT_ROOMS = f"""
WITH {SHEET_CTE},
    rooms AS (
        SELECT * FROM sheet WHERE detail_url <> ''
        QUALIFY row_number() OVER (PARTITION BY detail_url ORDER BY sheet_row) = 1
    )
SELECT detail_url, rent_yen FROM rooms
WHERE rent_yen + area_m2 + age_years + walk_minutes IS NOT NULL
QUALIFY row_number() OVER (ORDER BY md5('77:' || detail_url)) <= ceil(count(*) OVER () / 5)
"""
