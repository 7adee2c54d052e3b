"""Independent DuckDB SQL reference queries that the tests compare the labour jobs against."""

IS_WORKING_DAY = """
    NOT coalesce(dayofweek(work_date) = 0
                 OR work_date IN (SELECT holiday_date FROM holidays), false)"""

# Defines `reports` (NaN as null), `standing` (latest per site and day) and each site's `calendar`.
REPORTS_CTES = """
reports AS (
    SELECT * REPLACE (if(isnan(crew_size), NULL, crew_size) AS crew_size,
                      if(isnan(manhours), NULL, manhours) AS manhours)
    FROM daily_progress
),
standing AS (
    SELECT * FROM reports WHERE work_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, work_date ORDER BY received_at DESC, report_id DESC) = 1
),
calendar AS (
    SELECT site_id,
           unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE
               AS work_date
    FROM reports GROUP BY 1
)"""


def imputation_sql(table: str) -> str:
    """Build the `classified`, `medians` and `filled` CTEs for the given reports table."""
    return f"""
classified AS (
    SELECT *, CASE WHEN manhours IS NOT NULL THEN 'present'
                   WHEN working_day THEN 'report_not_submitted'
                   ELSE 'site_closed' END AS missing_reason
    FROM (SELECT *, {IS_WORKING_DAY} AS working_day FROM {table})
),
medians AS (
    SELECT site_id, median(manhours) AS median_manhours, median(crew_size) AS median_crew_size
    FROM classified WHERE missing_reason = 'present' GROUP BY 1
),
filled AS (
    SELECT report_id, site_id, work_date,
           CASE missing_reason WHEN 'present' THEN crew_size WHEN 'site_closed' THEN 0
                ELSE median_crew_size END AS crew_size,
           CASE missing_reason WHEN 'present' THEN manhours WHEN 'site_closed' THEN 0
                ELSE median_manhours END AS manhours,
           working_day, missing_reason, missing_reason = 'report_not_submitted' AS is_estimated
    FROM classified LEFT JOIN medians USING (site_id)
)"""


FILLED_CTES = f"{REPORTS_CTES}, {imputation_sql('reports')}"

_AUDITED_CTE = """
audited AS (
    SELECT * FROM filled JOIN labour_audits USING (report_id)
    WHERE lower(confirmed) = 'true' AND NOT isnan(manhours_true)
)"""

LABOUR_CLEAN = f"WITH {FILLED_CTES} SELECT * FROM filled"

LABOUR_COMPLETE_CALENDAR = f"""
WITH {REPORTS_CTES},
every_day AS (SELECT * FROM calendar LEFT JOIN standing USING (site_id, work_date)),
{imputation_sql("every_day")}
SELECT site_id, work_date, report_id, crew_size, manhours, missing_reason, is_estimated
FROM filled"""

LABOUR_ROLLING_MEDIAN_FILL = f"""
WITH {FILLED_CTES}
SELECT f.report_id, f.site_id, f.work_date, count(n.manhours) AS neighbours,
       coalesce(median(n.manhours), f.manhours) AS manhours,
       CASE WHEN count(n.manhours) > 0 THEN 'rolling'
            WHEN f.manhours IS NOT NULL THEN 'site' ELSE 'none' END AS basis
FROM filled f
LEFT JOIN reports n ON n.site_id = f.site_id AND abs(n.work_date - f.work_date) <= 14
WHERE f.is_estimated GROUP BY f.report_id, f.site_id, f.work_date, f.manhours"""

LABOUR_MISSING_PROFILE = f"""
WITH {REPORTS_CTES}
SELECT if(grouping(weekday) = 1, 'all', coalesce(weekday, 'unknown')) AS day_name,
       count(*) AS reports, count(*) - count(manhours) AS missing_reports,
       missing_reports / nullif(count(*), 0) AS missing_rate,
       coalesce(sum(manhours), 0) AS total_dropped,
       total_dropped + missing_reports * any_value(mean) AS total_mean_filled
FROM (SELECT *, dayname(work_date) AS weekday, avg(manhours) OVER () AS mean FROM reports)
GROUP BY ROLLUP (weekday)"""

SITE_LABOUR_MEDIANS = f"""
WITH {FILLED_CTES}
SELECT site_id, count(manhours) AS present_rows,
       count(*) FILTER (missing_reason = 'site_closed') AS closed_rows,
       count(*) FILTER (missing_reason = 'report_not_submitted') AS unsubmitted_rows,
       median(manhours) AS median_manhours, avg(manhours) AS mean_manhours,
       median(crew_size) FILTER (manhours IS NOT NULL) AS median_crew_size,
       NOT (unsubmitted_rows > 0 AND present_rows = 0) AS fillable
FROM classified GROUP BY 1"""

LABOUR_MONTHLY_TOTALS = f"""
WITH {FILLED_CTES}
SELECT site_id, date_trunc('month', work_date)::DATE AS work_month, count(*) AS reports,
       count(*) FILTER (missing_reason = 'site_closed') AS closed_rows,
       count(*) FILTER (is_estimated) AS estimated_rows,
       coalesce(sum(manhours) FILTER (NOT is_estimated), 0) AS measured_manhours,
       coalesce(sum(manhours) FILTER (is_estimated), 0) AS estimated_manhours,
       estimated_manhours / nullif(measured_manhours + estimated_manhours, 0) AS estimated_share
FROM filled GROUP BY 1, 2"""

LABOUR_IMPOSSIBLE_HOURS = f"""
WITH {REPORTS_CTES},
rated AS (
    SELECT * EXCLUDE (received_at), manhours / crew_size AS hours_per_worker
    FROM reports WHERE crew_size > 0
)
SELECT *, crew_size * (SELECT median(hours_per_worker) FROM rated
                       WHERE site_id = r.site_id AND hours_per_worker <= 24) AS usual_manhours
FROM rated r WHERE hours_per_worker > 24"""

SITE_ABSENT_DAYS = f"""
WITH {REPORTS_CTES}
SELECT site_id, work_date, {IS_WORKING_DAY} AS working_day, dayname(work_date) AS day_name
FROM (SELECT * FROM calendar EXCEPT SELECT site_id, work_date FROM reports)"""

LABOUR_REPORTING_GAPS = f"""
WITH {REPORTS_CTES},
working AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY work_date DESC) AS from_end
    FROM calendar WHERE {IS_WORKING_DAY}
),
silent AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY site_id ORDER BY work_date DESC) AS run
    FROM working ANTI JOIN (FROM reports WHERE manhours IS NOT NULL) USING (site_id, work_date)
)
SELECT site_id, min(work_date) AS first_day, max(work_date) AS last_day, count(*) AS silent_days,
       min(from_end) = 1 AS still_open
FROM silent GROUP BY site_id, run HAVING count(*) >= 3"""

LABOUR_CLEAN_WITH_STOPS = f"""
WITH gaps AS ({LABOUR_REPORTING_GAPS}), clean AS ({LABOUR_CLEAN})
SELECT clean.* REPLACE (
    if(still_open, 0, crew_size) AS crew_size, if(still_open, 0, manhours) AS manhours,
    if(still_open, 'site_stopped', missing_reason) AS missing_reason)
FROM clean LEFT JOIN gaps ON gaps.site_id = clean.site_id AND still_open AND silent_days >= 6
     AND is_estimated AND work_date BETWEEN first_day AND last_day"""

LABOUR_STRATEGY_TOTALS = f"""
WITH {FILLED_CTES}, {_AUDITED_CTE},
strategies (strategy) AS (VALUES ('drop'), ('fill_zero'), ('fill_mean'), ('by_cause')),
valued AS (
    SELECT strategy, manhours_true,
           CASE WHEN missing_reason = 'present' OR strategy = 'by_cause' THEN manhours
                WHEN report_id IS NULL THEN NULL
                WHEN strategy = 'fill_zero' THEN 0
                WHEN strategy = 'fill_mean' THEN (SELECT avg(manhours) FROM reports) END AS value
    FROM strategies LEFT JOIN audited ON true
)
SELECT strategy, count(value) AS reports, coalesce(sum(value), 0) AS total,
       coalesce(sum(manhours_true), 0) AS true_total,
       (total / nullif(true_total, 0) - 1) * 100 AS deviation_pct
FROM valued GROUP BY 1"""

LABOUR_FILL_ACCURACY = f"""
WITH {FILLED_CTES}, {_AUDITED_CTE}
SELECT site_id, count(*) AS estimated_rows, coalesce(sum(manhours), 0) AS estimated_total,
       coalesce(sum(manhours_true), 0) AS true_total, avg(abs(manhours - manhours_true)) AS mae
FROM audited WHERE is_estimated AND manhours IS NOT NULL GROUP BY ROLLUP (site_id)"""
