"""Compare each report that has reference SQL with that query's output on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans.registry import REPORTS, get_report_sql, list_reports_with_sql
from tests.comparison import assert_same_rows, run_sql

TABLES = ("awkward_dir", "typical_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Query planning dominates small reports, so they run concurrently."""
    dataset_dirs = {tables: request.getfixturevalue(tables) for tables in TABLES}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_report_equals_its_sql
    ]

    def collect_report(report, tables):
        return REPORTS[report](spark, dataset_dirs[tables]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["report"], case["tables"]): pool.submit(collect_report, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLES)
@pytest.mark.parametrize("report", list_reports_with_sql())
def test_report_equals_its_sql(request, results, report, tables):
    expected = run_sql(request.getfixturevalue(tables), get_report_sql(report))
    assert_same_rows(results[report, tables].result(), expected)
