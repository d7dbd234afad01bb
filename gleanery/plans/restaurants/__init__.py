"""Restaurant search plans: exports, keyword matching and Wi-Fi coverage."""

from gleanery.plans.restaurants.directory import (
    restaurant_csv_export,
    restaurant_keyword_search,
    restaurant_wifi_by_prefecture,
)

__all__ = [
    "restaurant_csv_export",
    "restaurant_keyword_search",
    "restaurant_wifi_by_prefecture",
]
