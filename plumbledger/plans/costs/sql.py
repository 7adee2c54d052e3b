"""Independent DuckDB SQL reference queries that the tests compare the cost jobs against."""

WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _parse_number_sql(expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({expr},
                                    '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
              AND isfinite(try_cast({expr} AS DOUBLE))
             THEN try_cast({expr} AS DOUBLE) END"""


# Defines `typed`: every cost entry with its amount, reason, quantity, price and line totals.
TYPED_CTES = rf"""
unmarked AS (
    SELECT *, regexp_replace(coalesce(amount_raw, ''), '(?i)[₩$€£]|KRW|USD', '', 'g') AS unmarked
    FROM cost_entries
),
bare AS (SELECT *, regexp_replace(unmarked, '[,{WHITE_SPACE}]', '', 'g') AS bare FROM unmarked),
parsed AS (
    SELECT * EXCLUDE (qty),
           regexp_full_match(bare, '-?\d+(\.\d+)?|\(\d+(\.\d+)?\)') AS well_formed,
           CASE WHEN well_formed
                THEN try_cast(replace(replace(bare, '(', '-'), ')', '') AS DECIMAL(20, 4))
           END AS amount,
           {_parse_number_sql("replace(bare.qty, ',', '')")} AS qty,
           {_parse_number_sql("unit_price_raw")} AS unit_price
    FROM bare
),
typed AS (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'amount not parseable'
                WHEN amount IS NULL THEN 'amount out of range' END AS reason,
           round_even(unit_price * qty, 0) AS line_total,
           round_even(round_even(unit_price * 1000, 0) / 1000 * qty, 0) AS screen_value
    FROM parsed
)"""

MONEY_PARSE = f"WITH {TYPED_CTES} SELECT entry_id, amount, reason FROM typed"

COST_ENTRIES_CLEAN = f"""
WITH {TYPED_CTES}
SELECT entry_id, contract_id, qty, unit_price, amount, line_total
FROM typed WHERE amount IS NOT NULL"""

COST_QUARANTINE = f"""
WITH {TYPED_CTES}
SELECT entry_id, coalesce(amount_raw, '') AS amount_raw, reason FROM typed WHERE amount IS NULL"""

AMOUNT_FORMAT_TOP = rf"""
WITH formats AS (
    SELECT regexp_replace(regexp_replace(coalesce(amount_raw, ''), '[\p{{Nd}},.]', '', 'g'),
                          '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS skeleton,
           count(*) AS entries
    FROM cost_entries GROUP BY 1
)
SELECT row_number() OVER (ORDER BY entries DESC, skeleton)::INT AS place, skeleton, entries
FROM formats QUALIFY place <= 6"""

COST_COERCION_PROFILE = f"""
WITH {TYPED_CTES}, both_ways AS (SELECT *, {_parse_number_sql("amount_raw")} AS naive FROM typed)
SELECT count(*) AS entries,
       count(*) - count(naive) AS naive_null,
       count(*) - count(amount) AS unparseable,
       count(amount) FILTER (naive IS NULL) AS destroyed,
       count(naive) FILTER (amount IS NULL) AS naive_only,
       coalesce(sum(naive), 0) AS naive_total,
       coalesce(sum(amount), 0) AS repaired_total,
       repaired_total::DOUBLE - naive_total AS recovered,
       coalesce(sum(line_total), 0) AS database_total,
       coalesce(sum(screen_value), 0) AS screen_total,
       coalesce(sum(screen_value - line_total), 0) AS rounding_gap
FROM both_ways"""

COST_PARSE_ACCURACY = f"""
WITH {TYPED_CTES},
audited AS (
    SELECT amount AS repaired, {_parse_number_sql("amount_raw")} AS naive, amount_true,
           coalesce(lower(recoverable) = 'true', false) AS legible
    FROM typed JOIN cost_audits USING (entry_id) WHERE amount_true IS NOT NULL
)""" + " UNION ALL ".join(
    f"""
SELECT '{strategy}' AS strategy, count(*) AS audited, count(*) FILTER (NOT legible) AS unrecoverable,
       count({strategy}) AS parsed, count(*) FILTER (legible AND {strategy} IS NULL) AS destroyed,
       count(*) FILTER (legible AND {strategy} <> amount_true) AS misread,
       coalesce(sum({strategy}), 0)::DOUBLE AS total,
       coalesce(sum(amount_true) FILTER (legible), 0)::DECIMAL(38, 0) AS true_total,
       (coalesce(sum({strategy}), 0) - true_total::DECIMAL(38, 4))::DOUBLE AS deviation,
       deviation / nullif(true_total, 0) * 100 AS deviation_pct
FROM audited""" for strategy in ("naive", "repaired")
)

ROUNDING_GAP_BY_CONTRACT = f"""
WITH {TYPED_CTES}
SELECT contract_id, count(*) AS entries,
       count(*) FILTER (screen_value <> line_total) AS differing_entries,
       sum(line_total) AS database_total, sum(screen_value) AS screen_total,
       sum(screen_value - line_total) AS rounding_gap
FROM typed WHERE qty IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1"""

COST_ROW_ACCOUNTING = f"""
WITH {TYPED_CTES}
SELECT contract_id, count(*) AS rows_in, count(amount) AS clean_rows,
       count(reason) AS quarantined_rows,
       count(*) FILTER (amount < 0) AS credit_rows,
       count(amount) FILTER (qty IS NULL) AS null_qty_rows,
       count(amount) FILTER (unit_price IS NULL) AS null_price_rows,
       coalesce(sum(amount), 0) AS amount_total
FROM typed GROUP BY 1"""

LINE_TOTAL_MISMATCHES = f"""
WITH {TYPED_CTES}, billed AS (SELECT *, abs(amount::VARCHAR::DOUBLE) AS magnitude FROM typed)
SELECT entry_id, contract_id, amount, line_total, magnitude - abs(line_total) AS difference,
       if(magnitude = abs(screen_value), 'screen_rounding', 'unexplained') AS cause
FROM billed WHERE abs(difference) > 0.5"""

CURRENCY_MIX_BY_CONTRACT = f"""
WITH {TYPED_CTES},
marked AS (
    SELECT contract_id, amount, list_distinct([
        if(regexp_matches(amount_raw, '(?i)₩|KRW'), 'KRW', NULL),
        if(regexp_matches(amount_raw, '(?i)[$]|USD'), 'USD', NULL),
        if(contains(amount_raw, '€'), 'EUR', NULL),
        if(contains(amount_raw, '£'), 'GBP', NULL)]) AS marks
    FROM typed WHERE amount IS NOT NULL
),
totals AS (
    SELECT contract_id,
           CASE len(marks) WHEN 0 THEN 'unmarked' WHEN 1 THEN marks[1]
                ELSE 'several' END AS currency,
           count(*) AS entries, sum(amount) AS amount_total
    FROM marked GROUP BY 1, 2
)
SELECT *, bool_or(currency = 'several') OVER contract
          OR count(*) FILTER (length(currency) = 3) OVER contract > 1 AS mixed
FROM totals WINDOW contract AS (PARTITION BY contract_id)"""

AMOUNT_LOCALE_SUSPECTS = rf"""
WITH {TYPED_CTES},
tight AS (
    SELECT *, regexp_replace(regexp_replace(unmarked, '[{WHITE_SPACE}]', '', 'g'),
                             '^\((\d.*)\)$', '-\1') AS signed
    FROM typed
)
SELECT entry_id, amount_raw, amount AS parsed_amount,
       try_cast(replace(replace(signed, '.', ''), ',', '.') AS DECIMAL(20, 4)) AS comma_amount
FROM tight WHERE regexp_full_match(signed, '-?(\d+|\d{{1,3}}(\.\d{{3}})+),\d\d?')"""

COST_DOUBLE_POSTINGS = f"""
WITH {TYPED_CTES}
SELECT min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id, contract_id,
       posted_at::DATE AS posted_date, amount, count(*) AS entries,
       sum(amount) - amount AS excess_amount
FROM typed
WHERE amount IS NOT NULL AND contract_id IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL
GROUP BY contract_id, posted_date, qty, unit_price, amount HAVING count(*) > 1"""

MONEY_DISPLAY_RENDER = f"""
WITH {TYPED_CTES},
sums AS (
    SELECT contract_id, sum(amount) AS exact FROM typed
    WHERE amount IS NOT NULL AND contract_id IS NOT NULL GROUP BY 1
),
net AS (
    SELECT contract_id,
           if(abs(exact) % 2 = 0.5, trunc(exact), round(exact))::DECIMAL(38, 0) AS net_amount,
           format('{{:,}}', abs(net_amount)::HUGEINT) AS grouped
    FROM sums
),
styled AS (
    SELECT contract_id, unnest(range(6))::INT AS style_no, net_amount,
           unnest([grouped, '₩' || grouped, replace(grouped, ',', ''), '  ' || grouped || '  ',
                   grouped || '.00', 'KRW ' || grouped]) AS shown
    FROM net
)
SELECT contract_id, style_no, net_amount,
       if(net_amount < 0, '(' || trim(shown) || ')', shown) AS display_text
FROM styled"""
