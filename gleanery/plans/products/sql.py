"""DuckDB SQL equivalents of the product plans."""

from gleanery.plans.sql import (
    json_integer,
    json_number,
    json_string,
    qualify_latest,
    service_ctes,
)

ITEMS_CTES = f"""{service_ctes("product", "$.Items")},
    items AS (
        SELECT response_id, fetched_at, search_term, pos,
            {json_string("record", "$.Item.itemCode")} AS item_code,
            {json_string("record", "$.Item.itemName")} AS item_name,
            {json_integer("record", "$.Item.itemPrice")} AS price,
            {json_string("record", "$.Item.itemUrl")} AS item_url,
            {json_integer("record", "$.Item.availability")} AS availability,
            {json_string("record", "$.Item.catchcopy")} AS catchcopy,
            {json_string("record", "$.Item.itemCaption")} AS item_caption,
            {json_number("record", "$.Item.reviewAverage")} AS review_average,
            {json_integer("record", "$.Item.reviewCount")} AS review_count,
            {json_string("record", "$.Item.shopCode")} AS shop_code,
            {json_string("record", "$.Item.shopName")} AS shop_name,
            {json_string("record", "$.Item.shopUrl")} AS shop_url
        FROM records
    )"""

PRODUCT_SEARCH_REPORT = f"""
WITH {ITEMS_CTES}
SELECT * EXCLUDE (fetched_at, search_term) FROM items
WHERE price >= 10000 AND review_count > 20
    AND (contains(item_name, 'バスローブ') OR contains(catchcopy, 'バスローブ')
        OR contains(item_caption, 'バスローブ'))
"""

PRODUCT_PRICE_ORDER = f"""
WITH {ITEMS_CTES}
SELECT response_id, pos, item_code, price,
    row_number() OVER (ORDER BY price NULLS LAST, response_id, pos) AS position
FROM items
"""

PRODUCT_PREVIEW = f"""
WITH {ITEMS_CTES}
SELECT response_id, pos, item_code, item_name, price,
    row_number() OVER (ORDER BY response_id, pos) <= 3 AS overall_first
FROM items WHERE pos < 3
"""

CHEAPEST_PER_KEYWORD = f"""
WITH {ITEMS_CTES}, offers AS (SELECT * FROM items {qualify_latest("search_term", "item_code")})
SELECT search_term,
    CAST(row_number() OVER (PARTITION BY search_term ORDER BY price, item_code) AS INT) AS position,
    item_code, item_name, price, review_count
FROM offers
WHERE search_term IS NOT NULL AND item_code IS NOT NULL AND price IS NOT NULL AND review_count > 20
QUALIFY position <= 3
"""

PRODUCT_DESCRIBE = f"""
WITH {ITEMS_CTES},
    cells(field, x) AS (
        SELECT 'itemPrice', CAST(price AS DOUBLE) FROM items
        UNION ALL SELECT 'availability', availability FROM items
        UNION ALL SELECT 'reviewAverage', review_average FROM items
        UNION ALL SELECT 'reviewCount', review_count FROM items
        UNION ALL SELECT unnest(['itemPrice', 'availability', 'reviewAverage', 'reviewCount']), NULL
    )
SELECT field, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM cells GROUP BY field
"""

SHOP_PRICE_DESCRIBE = f"""
WITH {ITEMS_CTES},
    latest AS (SELECT * FROM items WHERE item_code IS NOT NULL {qualify_latest("item_code")})
SELECT shop_code, count(*) AS n_items, count(*) FILTER (WHERE review_count > 20) AS n_reviewed,
    avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min_price,
    quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75, max(price) AS max_price
FROM latest WHERE shop_code IS NOT NULL GROUP BY shop_code
"""

PRODUCT_CATALOG = f"""
WITH {ITEMS_CTES}
SELECT item_code, item_name, shop_code, price, review_count,
    min(fetched_at) OVER (PARTITION BY item_code) AS first_seen, fetched_at AS last_seen
FROM items WHERE item_code IS NOT NULL {qualify_latest("item_code")}
"""

PRODUCT_PRICE_CHANGES = f"""
WITH {ITEMS_CTES}
SELECT response_id, pos, item_code, fetched_at AS changed_at,
    lag(price) OVER (PARTITION BY item_code ORDER BY fetched_at, response_id, pos) AS old_price,
    price AS new_price
FROM items WHERE item_code IS NOT NULL AND price IS NOT NULL
QUALIFY old_price <> new_price
"""

KEYWORD_HITS = f"""
WITH {ITEMS_CTES},
    keywords AS (
        SELECT DISTINCT search_term AS keyword,
            regexp_extract_all(replace(search_term, chr(12288), ' '), '[^ ]+') AS words
        FROM api_responses WHERE service = 'product'
    )
SELECT keyword, item_code, item_name, price
FROM keywords, (SELECT * FROM items WHERE item_code IS NOT NULL {qualify_latest("item_code")})
WHERE list_bool_and([
    coalesce(contains(item_name, w) OR contains(catchcopy, w) OR contains(item_caption, w), false)
    FOR w IN words])
"""
