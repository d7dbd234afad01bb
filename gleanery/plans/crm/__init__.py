"""CRM account jobs: exports, upserts and bulk loads."""

from gleanery.plans.crm.accounts import crm_account_export, crm_account_upsert
from gleanery.plans.crm.bulk_load import bulk_load_batches, sandbox_account_batches

__all__ = [
    "bulk_load_batches",
    "crm_account_export",
    "crm_account_upsert",
    "sandbox_account_batches",
]
