"""DuckDB SQL reference queries for the CRM jobs."""

from gleanery.plans.sql import json_string, service_ctes

RECORDS_CTES = service_ctes("crm", "$.records")

ACCOUNT_EXPORT = f"""
WITH {RECORDS_CTES}
SELECT response_id, pos, cells[1] AS attributes, cells[2] AS account_id, cells[3] AS account_name,
    cells[4] AS phone
FROM (SELECT *, json_extract_string(record, '$.*') AS cells FROM records)
"""


def _latest_value_sql(key: str) -> str:
    return f"""first({json_string("record", f"$.{key}")}
        ORDER BY fetched_at DESC, response_id DESC, pos DESC)
        FILTER (WHERE json_exists(record, '$.{key}'))"""


CURRENT_ACCOUNTS = f"""
WITH {RECORDS_CTES}
SELECT {json_string("record", "$.Id")} AS account_id, {_latest_value_sql("Name")} AS account_name,
    {_latest_value_sql("Phone")} AS phone, {_latest_value_sql("BillingState")} AS billing_state,
    max(fetched_at) AS last_seen
FROM records WHERE account_id IS NOT NULL GROUP BY 1
"""

BULK_LOAD_BATCHES = """
SELECT row_no // 200 AS batch_no, count(*) AS n_records,
    '[' || string_agg(record, ',' ORDER BY row_no) || ']' AS payload
FROM (
    SELECT row_number() OVER (ORDER BY c_custkey) - 1 AS row_no,
        json_object('AccountNumber', c_custkey, 'Name', c_name, 'Industry', c_mktsegment) AS record
    FROM customer
) GROUP BY 1
"""
