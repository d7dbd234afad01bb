"""Product search plans: reports, price statistics and a current-state catalog."""

from gleanery.plans.products.catalog import (
    product_catalog_upsert,
    product_price_changes,
)
from gleanery.plans.products.index import (
    build_product_index,
    product_index_refresh,
    product_index_search,
    search_product_index,
    update_product_index,
)
from gleanery.plans.products.reports import (
    cheapest_per_keyword,
    product_preview,
    product_price_order,
    product_search_report,
)
from gleanery.plans.products.statistics import (
    distinct_items_approx,
    product_describe,
    product_describe_approx,
    shop_price_describe,
)

__all__ = [
    "build_product_index",
    "cheapest_per_keyword",
    "distinct_items_approx",
    "product_catalog_upsert",
    "product_describe",
    "product_describe_approx",
    "product_index_refresh",
    "product_index_search",
    "product_preview",
    "product_price_changes",
    "product_price_order",
    "product_search_report",
    "search_product_index",
    "shop_price_describe",
    "update_product_index",
]
