"""Plan shape: no Python in the plans, no Cartesian products, filters in the scans, lookups broadcast."""

import pytest

from pundi.plans import analytics, balances, quality, registers, summaries
from tests.helpers import data_dir

PLANS = {
    "balance_assets": balances.balance_assets,
    "budget_financing_in": balances.budget_financing_in,
    "trial_balance": balances.trial_balance,
    "journal_register": registers.journal_register,
    "disbursement_register": registers.disbursement_register,
    "posted_budget_summary": summaries.posted_budget_summary,
    "top_payees": analytics.top_payees,
    "duplicate_payment_candidates": analytics.duplicate_payment_candidates,
    "opening_balance_reconciliation": quality.opening_balance_reconciliation,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian_product(spark, name):
    plan = _plan(PLANS[name](spark, data_dir("sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan, f"{name} uses {node}"


def test_balance_filters_reach_the_scans(spark):
    plan = _plan(balances.operating_surplus(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(kd_rek90_1), EqualTo(kd_rek90_1,7)" in plan.replace("\n", " ") or \
        "EqualTo(kd_rek90_1,7)" in plan
    assert "EqualTo(kd_rek90_2,4)" in plan


def test_journal_register_names_come_from_broadcasts(spark):
    plan = _plan(registers.journal_register(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 4
    # Only the header/line join and no lookup shuffles the journal lines.
    assert plan.count("SortMergeJoin") <= 1


def test_top_payees_limits_groups_before_the_window(spark):
    plan = _plan(analytics.top_payees(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_realisation_rate_reads_the_journal_once(spark, odd):
    from pundi.plans.balances import budget_realisation_rate

    plan = budget_realisation_rate(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("debet#") and sum("Relation" in line and "debet" in line for line in plan.splitlines()) == 1
