"""Independent DuckDB SQL implementations of the billing jobs, used as references in tests."""

from plumbledger.plans.costs.sql import TYPED_CTES
from plumbledger.plans.vendors.sql import (
    RESOLVED,
    VENDOR_ENTITY_DIMENSION,
    build_name_key_sql,
)


def _latest_non_null_sql(column: str) -> str:
    return f"""
        first(h.{column} ORDER BY h.effective_from DESC NULLS FIRST, h.revision_id DESC)
            FILTER (h.{column} IS NOT NULL) AS {column}"""


def _union_all(statements) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def current_vendors_sql(history: str) -> str:
    """Return a subquery that selects one current row per vendor from the `history` table."""
    return f"""(
    SELECT vendor_id, {_latest_non_null_sql("vendor_name")}, {_latest_non_null_sql("grade")},
           max(h.effective_from) AS effective_from, count(DISTINCT revision_id) AS revisions
    FROM {history} h WHERE vendor_id IS NOT NULL GROUP BY 1
)"""


def contract_view_sql(history: str) -> str:
    """Return a subquery that left-joins contracts to their current vendor in `history`."""
    return f"""(
    SELECT c.*, vendor_name, grade, effective_from, revisions IS NULL AS unmatched
    FROM contracts c LEFT JOIN {current_vendors_sql(history)} USING (vendor_id)
)"""


CONTRACT_VIEW_CTE = f"contract_view AS {contract_view_sql('vendor_history')}"

MATCH_STATUS = """
    CASE unmatched WHEN false THEN 'matched' WHEN true THEN 'no_vendor' ELSE 'no_contract' END"""

_PAID_CTE = """
paid AS (
    SELECT DISTINCT payment_id, contract_id, period_no,
           CASE WHEN abs(paid_amount) < 1e16
                THEN try_cast(paid_amount::VARCHAR AS DECIMAL(38, 2)) END AS value
    FROM progress_payments
)"""

VENDOR_CURRENT_DIMENSION = f"FROM {current_vendors_sql('vendor_history')}"

VENDOR_VALIDITY_INTERVALS = f"""
WITH periods AS (
    SELECT vendor_id, effective_from AS valid_from,
           lead(effective_from) OVER (PARTITION BY vendor_id ORDER BY effective_from) AS valid_to
    FROM vendor_history WHERE effective_from IS NOT NULL GROUP BY 1, 2
)
SELECT p.vendor_id, valid_from, valid_to, {_latest_non_null_sql("vendor_name")}, {_latest_non_null_sql("grade")},
       valid_to IS NULL AS is_current
FROM periods p JOIN vendor_history h ON h.vendor_id = p.vendor_id AND effective_from <= valid_from
GROUP BY 1, 2, 3"""

VENDOR_REVISION_CONFLICTS = """
SELECT vendor_id, effective_from, count(DISTINCT revision_id) AS revisions,
       max(revision_id) AS winning_revision_id, count(DISTINCT vendor_name) AS distinct_names,
       count(DISTINCT grade) AS distinct_grades,
       distinct_names > 1 OR distinct_grades > 1 AS disagree
FROM vendor_history WHERE vendor_id IS NOT NULL GROUP BY 1, 2 HAVING revisions > 1"""

CONTRACT_VIEW_BUILD = f"WITH {CONTRACT_VIEW_CTE} FROM contract_view"

ORPHAN_VENDOR_EXPOSURE = f"""
WITH {CONTRACT_VIEW_CTE}
SELECT vendor_id, count(*) AS contract_count,
       coalesce(sum(contract_amount), 0)::DECIMAL(38, 0) AS amount_retained,
       min(signed_date) AS first_signed, max(signed_date) AS last_signed
FROM contract_view WHERE unmatched GROUP BY 1"""

ORPHAN_VENDOR_PROPOSALS = f"""
WITH {CONTRACT_VIEW_CTE}, {RESOLVED},
orphans AS (FROM contract_view WHERE unmatched),
support AS (
    SELECT o.contract_id, entity_id, count(*) AS entries
    FROM orphans o
    JOIN orphans sibling ON sibling.vendor_id = o.vendor_id OR sibling.contract_id = o.contract_id
    JOIN cost_entries e ON e.contract_id = sibling.contract_id
    JOIN cost_bookings USING (entry_id) JOIN resolved USING (record_id)
    GROUP BY 1, 2
),
tallies AS (
    SELECT contract_id, vendor_id, contract_amount,
           coalesce(sum(entries), 0)::BIGINT AS evidence_entries, count(entries) AS candidates,
           coalesce(max(entries), 0) AS top_entries,
           CASE WHEN candidates = 0 THEN 'no_evidence' WHEN candidates = 1 THEN 'unanimous'
                WHEN top_entries > evidence_entries / 2 THEN 'majority'
                ELSE 'disputed' END AS status,
           arg_max(entity_id, entries) AS leader
    FROM orphans LEFT JOIN support USING (contract_id) GROUP BY 1, 2, 3
)
SELECT tallies.* EXCLUDE (leader), entity_id, vendor_name
FROM tallies LEFT JOIN ({VENDOR_ENTITY_DIMENSION}) ON entity_id = leader AND status <> 'disputed'
"""

CONTRACT_POINT_IN_TIME_VIEW = f"""
WITH {CONTRACT_VIEW_CTE}
SELECT contract_id, c.vendor_id, contract_amount, signed_date,
       {_latest_non_null_sql("vendor_name")}, {_latest_non_null_sql("grade")},
       CASE WHEN unmatched THEN 'no_vendor' WHEN signed_date IS NULL THEN 'no_date'
            WHEN count(revision_id) = 0 THEN 'not_yet_effective' ELSE 'matched' END AS match_status
FROM contract_view c
LEFT JOIN vendor_history h ON h.vendor_id = c.vendor_id AND h.effective_from <= signed_date
GROUP BY 1, 2, 3, 4, unmatched"""

COST_ENTRIES_WITH_VENDOR = f"""
WITH {TYPED_CTES}, {CONTRACT_VIEW_CTE}
SELECT entry_id, contract_id, amount, vendor_id, vendor_name, grade, {MATCH_STATUS} AS match_status
FROM typed LEFT JOIN contract_view USING (contract_id) WHERE amount IS NOT NULL"""

CONTRACT_RECONCILIATION = f"""
WITH {TYPED_CTES}, {_PAID_CTE},
ids AS (
    SELECT contract_id FROM contracts UNION SELECT contract_id FROM paid
    UNION SELECT contract_id FROM typed
),
figures AS (
    SELECT i.contract_id, c.contract_id IS NULL AS is_unknown, contract_amount, p.*, t.*
    FROM ids i LEFT JOIN contracts c ON c.contract_id = i.contract_id,
    LATERAL (SELECT count(*) AS payments, coalesce(sum(value), 0) AS paid_total
             FROM paid WHERE paid.contract_id = i.contract_id) p,
    LATERAL (SELECT count(*) AS cost_rows, count(reason) AS quarantined_rows,
                    coalesce(sum(amount), 0) AS cost_total
             FROM typed WHERE typed.contract_id = i.contract_id) t
    WHERE i.contract_id IS NOT NULL
)
SELECT * EXCLUDE (is_unknown),
       CASE WHEN is_unknown THEN 'no_contract' WHEN contract_amount IS NULL THEN 'no_amount'
            WHEN paid_total = contract_amount THEN 'settled'
            WHEN paid_total > contract_amount THEN 'overpaid' ELSE 'open' END AS pay_status
FROM figures"""

PAYMENT_REPEATED_PERIODS = f"""
WITH {_PAID_CTE}
SELECT contract_id, period_no, min(payment_id) FILTER (value > 0) AS first_payment_id,
       count(*) FILTER (value > 0) AS payouts, count(*) FILTER (value < 0) AS reversals,
       sum(value) AS net_paid,
       net_paid - first(value ORDER BY payment_id) FILTER (value > 0) AS excess_paid
FROM paid WHERE contract_id IS NOT NULL AND period_no IS NOT NULL
GROUP BY 1, 2 HAVING payouts > 1"""

GRADE_MONTH_SPEND = f"""
WITH {TYPED_CTES}, {CONTRACT_VIEW_CTE}
SELECT date_trunc('month', posted_at)::DATE AS posted_month, {MATCH_STATUS} AS match_status, grade,
       count(amount) AS clean_rows, count(reason) AS quarantined_rows,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS charges,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS credits,
       coalesce(sum(amount), 0) AS net_amount, count(DISTINCT vendor_id) AS vendor_count
FROM typed LEFT JOIN contract_view USING (contract_id) GROUP BY 1, 2, 3"""

COMPANY_CONTRACT_TOTALS = f"""
WITH {CONTRACT_VIEW_CTE}, {RESOLVED},
pooled AS (
    SELECT c.*, if(norm_key = '', NULL, coalesce('BRN:' || chosen_no, norm_key)) AS cluster_key
    FROM (SELECT *, {build_name_key_sql("vendor_name")} AS norm_key FROM contract_view) c
    LEFT JOIN (SELECT DISTINCT norm_key, chosen_no FROM resolved) USING (norm_key)
)
SELECT cluster_key, entity_id, count(DISTINCT vendor_id) AS vendor_accounts,
       count(*) AS contract_count, coalesce(sum(contract_amount), 0)::DECIMAL(38, 0) AS amount_total
FROM pooled LEFT JOIN (SELECT DISTINCT cluster_key, entity_id FROM resolved) USING (cluster_key)
GROUP BY 1, 2"""

_NAIVE_JOIN_CTE = """
naive AS (
    SELECT c.*, revision_id, grade
    FROM contracts c LEFT JOIN vendor_history h ON c.vendor_id IS NOT DISTINCT FROM h.vendor_id
)"""

JOIN_HAZARD_PROFILE = f"""
WITH {_NAIVE_JOIN_CTE}
SELECT *, (amount_after::DOUBLE / nullif(amount_before, 0) - 1) * 100 AS inflation_pct
FROM (SELECT count(*) AS contract_rows, count(DISTINCT contract_id) AS contract_keys
      FROM contracts),
     (SELECT count(*) AS vendor_rows, count(DISTINCT vendor_id) AS vendor_keys FROM vendor_history),
     (SELECT count(*) AS payment_rows, count(DISTINCT contract_id) AS payment_keys
      FROM progress_payments),
     (SELECT count(DISTINCT vendor_id) AS missing_keys,
             coalesce(list_sort(list_distinct(list(vendor_id)))[:5], []) AS smallest_missing,
             count(*) AS rows_at_risk,
             coalesce(sum(contract_amount), 0)::DECIMAL(38, 0) AS amount_at_risk
      FROM naive WHERE revision_id IS NULL),
     (SELECT coalesce(sum(contract_amount), 0)::DECIMAL(38, 0) AS amount_before FROM contracts),
     (SELECT count(*) AS rows_after,
             coalesce(sum(contract_amount), 0)::DECIMAL(38, 0) AS amount_after
      FROM naive)"""

JOIN_INFLATION_BY_GRADE = f"""
WITH {CONTRACT_VIEW_CTE}, {_NAIVE_JOIN_CTE}
SELECT grade, count(*) FILTER (is_naive) AS naive_rows,
       coalesce(sum(contract_amount) FILTER (is_naive), 0)::DECIMAL(38, 0) AS naive_amount,
       count(*) FILTER (NOT is_naive) AS safe_rows,
       coalesce(sum(contract_amount) FILTER (NOT is_naive), 0)::DECIMAL(38, 0) AS safe_amount,
       (naive_amount::DOUBLE / nullif(safe_amount, 0) - 1) * 100 AS inflation_pct
FROM (SELECT grade, contract_amount, true AS is_naive FROM naive
      UNION ALL SELECT grade, contract_amount, false FROM contract_view)
GROUP BY 1"""

GUARDED_JOIN_VERDICTS = f"""
WITH {TYPED_CTES}, clean AS (FROM typed WHERE amount IS NOT NULL),
vendors AS {current_vendors_sql("vendor_history")}
""" + _union_all(
    f"""
    SELECT '{name}' AS join_name, repeated_keys = 0 AS accepted, *
    FROM (SELECT count(*) AS repeated_keys
          FROM (SELECT {key} FROM {right} GROUP BY 1 HAVING count(*) > 1))
    JOIN (SELECT count(*) AS rows_before,
                 coalesce(sum({measure}), 0)::DECIMAL(38, 4) AS measure_before FROM {left}) ON true
    LEFT JOIN (SELECT count(*) AS rows_after,
                      coalesce(sum({measure}), 0)::DECIMAL(38, 4) AS measure_after,
                      count(*) - count(found) AS unmatched_rows
               FROM {left} l LEFT JOIN (SELECT {key}, true AS found FROM {right}) r
               ON l.{key} IS NOT DISTINCT FROM r.{key}) ON repeated_keys = 0"""
    for name, left, right, key, measure in (
        ("contracts_current", "contracts", "vendors", "vendor_id", "contract_amount"),
        (
            "contracts_history",
            "contracts",
            "vendor_history",
            "vendor_id",
            "contract_amount",
        ),
        (
            "contracts_payments",
            "contracts",
            "progress_payments",
            "contract_id",
            "contract_amount",
        ),
        ("costs_contracts", "clean", "contracts", "contract_id", "amount"),
    )
)

ONE_TO_ONE_JOIN_AUDIT = _union_all(
    f"""
    SELECT '{name}' AS join_name, count(*) FILTER (l.n > 1) AS left_repeated,
           count(*) FILTER (r.n > 1) AS right_repeated,
           left_repeated + right_repeated = 0 AS accepted,
           if(accepted, count(l.n * r.n), NULL) AS joined_rows,
           count(*) - count(r.n) AS left_only, count(*) - count(l.n) AS right_only
    FROM (SELECT {key}, count(*) AS n FROM {left} GROUP BY 1) l
    FULL JOIN (SELECT {key}, count(*) AS n FROM {right} GROUP BY 1) r USING ({key})"""
    for name, left, right, key in (
        ("reports_audits", "daily_progress", "labour_audits", "report_id"),
        ("records_labels", "vendor_registry", "vendor_labels", "record_id"),
        ("entries_corrections", "cost_entries", "cost_corrections", "entry_id"),
    )
)

KEY_CARDINALITY_REPORT = _union_all(
    f"""
    SELECT '{table}.{key}' AS key_name, count(*) AS row_count, count(*) - count({key}) AS null_rows,
           count(DISTINCT {key}) AS distinct_keys, row_count - distinct_keys AS extra_rows,
           count(*) FILTER (nth = 2) AS repeated_keys, coalesce(max(nth), 0) AS max_rows_per_key,
           repeated_keys = 0 AS is_unique
    FROM (SELECT {key}, row_number() OVER (PARTITION BY {key}) AS nth FROM {table})"""
    for table, key in (
        ("contracts", "contract_id"),
        ("contracts", "vendor_id"),
        ("vendor_history", "vendor_id"),
        ("progress_payments", "payment_id"),
        ("progress_payments", "contract_id"),
        ("cost_entries", "entry_id"),
        ("cost_entries", "contract_id"),
    )
)

FOREIGN_KEY_COVERAGE = f"WITH {TYPED_CTES}, {_PAID_CTE} " + _union_all(
    f"""
    SELECT '{name}' AS link_name, *
    FROM (SELECT count(*) AS child_rows, count(*) - count({key}) AS null_key_rows FROM {child}),
         (SELECT count(DISTINCT {key}) AS missing_keys,
                 coalesce(list_sort(list(DISTINCT {key}))[:5], []) AS smallest_missing,
                 count(*) AS rows_at_risk,
                 coalesce(sum({measure}), 0)::DECIMAL(38, 4) AS amount_at_risk
          FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL)"""
    for name, child, parent, key, measure in (
        (
            "contracts_vendors",
            "contracts",
            "vendor_history",
            "vendor_id",
            "contract_amount",
        ),
        ("costs_contracts", "typed", "contracts", "contract_id", "amount"),
        ("payments_contracts", "paid", "contracts", "contract_id", "value"),
    )
)
