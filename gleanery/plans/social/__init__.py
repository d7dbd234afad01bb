"""Social network jobs: timelines, profiles and the follow graph."""

from gleanery.plans.social.graph import follow_audience_approx, follow_hops
from gleanery.plans.social.profiles import (
    first_followee,
    handle_lookup,
    user_entity_urls,
)
from gleanery.plans.social.timelines import home_timeline

__all__ = [
    "first_followee",
    "follow_audience_approx",
    "follow_hops",
    "handle_lookup",
    "home_timeline",
    "user_entity_urls",
]
