import math
from datetime import date

from plumbledger.operators.imputation import clean_reports
from tests.support.compare import collect_rows
from tests.support.exports import export

SUNDAY = date(2025, 3, 2)
MONDAY = date(2025, 3, 3)
HOLIDAY = date(2025, 3, 4)


def test_imputes_missing_values_by_cause(spark):
    cases = [
        (("A", MONDAY, 10.0, 80.0), (10, 80, True, "present", False)),
        (("A", SUNDAY, None, 20.0), (None, 20, False, "present", False)),
        (("A", SUNDAY, 3.0, None), (0, 0, False, "site_closed", False)),
        (("A", HOLIDAY, None, math.nan), (0, 0, False, "site_closed", False)),
        (("A", MONDAY, 99.0, None), (10, 50, True, "report_not_submitted", True)),
        (("A", None, None, None), (10, 50, True, "report_not_submitted", True)),
        (("B", MONDAY, math.nan, 0.0), (None, 0, True, "present", False)),
        (("B", MONDAY, 4.0, None), (None, 0, True, "report_not_submitted", True)),
        (("C", MONDAY, 4.0, None), (None, None, True, "report_not_submitted", True)),
    ]
    reports_df = export(
        spark, "daily_progress", [(n, *row) for n, (row, _) in enumerate(cases)]
    )
    imputed_df = clean_reports(
        reports_df, export(spark, "holidays", [(HOLIDAY,), (HOLIDAY,)])
    )
    columns = ("crew_size", "manhours", "working_day", "missing_reason", "is_estimated")
    assert collect_rows(imputed_df.orderBy("report_id").select(*columns)) == [
        expected for _, expected in cases
    ]
