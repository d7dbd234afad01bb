"""General-purpose web ingestion jobs: requests, stored responses and raw web pages."""

from gleanery.plans.web.discovery import json_record_columns
from gleanery.plans.web.fetching import http_fetch, request_urls, requests_to_retry
from gleanery.plans.web.harvest import api_harvest_job
from gleanery.plans.web.pages import html_page_fields, html_page_links
from gleanery.plans.web.responses import post_feed_titles, response_validation
from gleanery.plans.web.salvage import response_record_salvage
from gleanery.plans.web.searches import search_services

__all__ = [
    "api_harvest_job",
    "html_page_fields",
    "html_page_links",
    "http_fetch",
    "json_record_columns",
    "post_feed_titles",
    "request_urls",
    "requests_to_retry",
    "response_record_salvage",
    "response_validation",
    "search_services",
]
