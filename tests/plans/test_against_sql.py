"""Compare batch jobs with their reference SQL, if any, on sample, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbledger.catalog import BATCH_JOBS
from plumbledger.plans.billing import sql as billing_sql
from plumbledger.plans.costs import sql as costs_sql
from plumbledger.plans.labour import sql as labour_sql
from plumbledger.plans.ledger import sql as ledger_sql
from plumbledger.plans.vendors import sql as vendors_sql
from tests.support.compare import assert_matches_sql

# A job's reference query is the uppercase constant of the same name in its package's sql module.
STATEMENTS = {
    name.lower(): statement
    for module in (billing_sql, costs_sql, labour_sql, ledger_sql, vendors_sql)
    for name, statement in vars(module).items()
    if name.lower() in BATCH_JOBS
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected jobs' comparisons on one source concurrently, since each mostly waits."""
    source = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def assert_job_matches_sql(job_name: str) -> None:
        assert_matches_sql(
            BATCH_JOBS[job_name](session, source), STATEMENTS[job_name], source
        )

    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_jobs = sorted({item.callspec.params["name"] for item in test_items})
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, name) for name in selected_jobs
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "damage",
    [
        "amount + 0.0001 AS amount",
        "upper(reason) AS reason",
        "entry_id + 1 AS entry_id",
    ],
)
def test_sql_comparison_detects_mismatch(spark, awkward, damage):
    mutated_sql = f"SELECT * REPLACE ({damage}) FROM ({costs_sql.MONEY_PARSE})"
    with pytest.raises(AssertionError):
        assert_matches_sql(
            BATCH_JOBS["money_parse"](spark, awkward), mutated_sql, awkward
        )
