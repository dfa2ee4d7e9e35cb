"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from basketry.plans import get_all_jobs
from tests.support import assert_same_table, run_sql, get_reference_sql

JOBS = get_all_jobs()
ITEM_SLICING_JOBS = [
    "panel_fixed_index",
    "panel_chained_index",
    "base_relatives",
    "period_relatives",
    "basket_turnover",
    "incremental_index_update",
    "index_vintages",
    "index_from_quotes",
    "monthly_tornqvist",
    "real_spending",
    "chain_drift_geks",
]


@pytest.mark.parametrize("case", ["sample", "awkward", "split"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(job_result, cases, name, case):
    data_dir, _ = cases[case]
    expected = run_sql(data_dir, get_reference_sql(JOBS[name]))
    assert expected.num_rows > 0
    assert_same_table(job_result, expected)


@pytest.mark.parametrize("case", ["sliced"])
@pytest.mark.parametrize("name", ITEM_SLICING_JOBS)
def test_job_matches_reference_sql_with_hot_basket_and_no_hot_items(
    job_result, cases, name, case
):
    data_dir, _ = cases[case]
    assert_same_table(job_result, run_sql(data_dir, get_reference_sql(JOBS[name])))


@pytest.mark.parametrize("case", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(job_result, name, case):
    assert job_result.num_rows == 0
