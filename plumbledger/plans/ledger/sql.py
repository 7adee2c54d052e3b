"""Independent DuckDB SQL reference implementation of the cost ledger, used by the tests."""

from plumbledger.plans.costs.sql import TYPED_CTES
from plumbledger.plans.vendors.sql import RESOLVED, VENDOR_ENTITY_DIMENSION

COST_LEDGER_PUBLISH = f"""
WITH {TYPED_CTES}, dimension AS ({VENDOR_ENTITY_DIMENSION}),
linked AS (
    SELECT *, (contract_id % n + n) % n + 1 AS entity_id
    FROM typed, (SELECT nullif(count(*), 0) AS n FROM dimension) WHERE amount IS NOT NULL
)
SELECT entry_id, contract_id, qty, coalesce(unit_price_raw, '') AS unit_price_raw, amount_raw,
       amount, unit_price, line_total, entity_id, vendor_name, cluster_key IS NULL AS unmatched
FROM linked LEFT JOIN dimension USING (entity_id)"""


def booked_ledger(entries: str, corrections: str, registry: str) -> str:
    """Build SQL for the corrected ledger with booked vendors from the given tables or subqueries."""
    return f"""
WITH standing AS (
    SELECT entry_id, amount_raw AS text, true AS corrected FROM {corrections}
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT * REPLACE (if(corrected, text, amount_raw) AS amount_raw)
    FROM {entries} LEFT JOIN standing USING (entry_id)
),
registered AS (FROM {registry})
SELECT entry_id, amount, cluster_key
FROM (WITH cost_entries AS (FROM corrected), {TYPED_CTES} FROM typed WHERE amount IS NOT NULL)
LEFT JOIN cost_bookings USING (entry_id)
LEFT JOIN (WITH vendor_registry AS (FROM registered), {RESOLVED} FROM resolved) USING (record_id)"""


BOOKED_LEDGER_PUBLISH = booked_ledger(
    "cost_entries", "cost_corrections", "vendor_registry"
)
