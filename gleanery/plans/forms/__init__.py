"""Form submission jobs: postal code lookups and purchase totals."""

from gleanery.plans.forms.answers import postal_lookup, purchase_totals

__all__ = ["postal_lookup", "purchase_totals"]
