"""Rental listings: search page scraping, history tracking and analysis."""

from gleanery.plans.listings.analysis import (
    listing_numeric_values,
    listing_rent_by_station,
    listing_search,
)
from gleanery.plans.listings.history import (
    listing_favorites_merge,
    listing_history_update,
    listing_run_changes,
)
from gleanery.plans.listings.raw_pages import raw_page_scrape
from gleanery.plans.listings.rent_model import (
    listing_offer_ratings,
    listing_rent_forest,
)
from gleanery.plans.listings.scraping import listing_scrape
from gleanery.plans.listings.sheet import save_sheet_version, snapshot_sheet

__all__ = [
    "listing_favorites_merge",
    "listing_history_update",
    "listing_numeric_values",
    "listing_offer_ratings",
    "listing_rent_by_station",
    "listing_rent_forest",
    "listing_run_changes",
    "listing_scrape",
    "listing_search",
    "raw_page_scrape",
    "save_sheet_version",
    "snapshot_sheet",
]
