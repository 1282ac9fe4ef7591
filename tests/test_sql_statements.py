"""Every query with a statement in SQL gives the same rows as DuckDB running it."""

import pytest

from pundi.plans import analytics, audit, balances, books, quality, registers, statements, summaries
from pundi.sources import bucketed, entity_databases, landing
from pundi.streaming import corrections
from tests.helpers import assert_same_rows, data_dir

QUERIES = {
    "fiscal_context": (registers.fiscal_context_query, registers.FISCAL_CONTEXT_SQL),
    "account_dimension": (registers.account_dimension_query, balances.ACCOUNT_DIMENSION_SQL),
    "journal_lines_with_headers": (registers.journal_lines_with_headers,
                                   registers.JOURNAL_LINES_WITH_HEADERS_SQL),
    "journal_movements": (balances.journal_movements, balances.JOURNAL_MOVEMENTS_SQL),
    "opening_balances": (balances.opening_balances, balances.OPENING_BALANCES_SQL),
    "budget_totals": (balances.budget_totals, balances.BUDGET_TOTALS_SQL),
    "trial_balance": (balances.trial_balance, balances.TRIAL_BALANCE_SQL),
    "balance_sheet_equation": (balances.balance_sheet_equation, balances.BALANCE_SHEET_EQUATION_SQL),
    "budget_realisation_rate": (balances.budget_realisation_rate, balances.BUDGET_REALISATION_RATE_SQL),
    "payment_lines": (registers.payment_lines, registers.PAYMENT_LINES_SQL),
    "deposit_lines": (registers.deposit_lines, registers.DEPOSIT_LINES_SQL),
    "disbursement_register": (registers.disbursement_register, registers.DISBURSEMENT_REGISTER_SQL),
    "deposit_register": (registers.deposit_register, registers.DEPOSIT_REGISTER_SQL),
    "contract_payments": (registers.contract_payments, registers.CONTRACT_PAYMENTS_SQL),
    "contract_register": (registers.contract_register, registers.CONTRACT_REGISTER_SQL),
    "journal_register": (registers.journal_register, registers.JOURNAL_REGISTER_SQL),
    "posted_budget_summary": (summaries.posted_budget_summary, summaries.POSTED_BUDGET_SUMMARY_SQL),
    "posted_operating_summary": (summaries.posted_operating_summary, summaries.POSTED_OPERATING_SUMMARY_SQL),
    "posted_summary_formatted": (summaries.posted_summary_formatted, summaries.POSTED_SUMMARY_FORMATTED_SQL),
    "source_landing": (landing.source_landing, landing.SOURCE_LANDING_SQL),
    "statement_rollup": (statements.statement_rollup, statements.STATEMENT_ROLLUP_SQL),
    "equity_changes_statement": (statements.equity_changes_statement, statements.EQUITY_CHANGES_SQL),
    "bucketed_journal_movements": (bucketed.bucketed_journal_movements, balances.JOURNAL_MOVEMENTS_SQL),
    "trial_balance_changes": (corrections.trial_balance_changes, corrections.TRIAL_BALANCE_CHANGES_SQL),
}
for _name in balances.BALANCE_RULES:
    QUERIES[_name] = (getattr(balances, _name), getattr(balances, _name.upper() + "_SQL"))
for _name in ["monthly_unit_spending", "monthly_cash_position", "contract_payment_progress",
              "pending_payment_orders", "payee_totals", "top_payees", "budget_revision_history",
              "posting_status_summary", "consolidated_level3_totals", "duplicate_payment_candidates"]:
    QUERIES[_name] = (getattr(analytics, _name), getattr(analytics, _name.upper() + "_SQL"))
for _name in ["general_ledger", "cash_flow_statement", "budget_availability", "document_ledger_reconciliation",
              "entity_report_summary"]:
    QUERIES[_name] = (getattr(books, _name), getattr(books, _name.upper() + "_SQL"))
for _name in ["source_layout_import", "disbursements_by_own_chart", "lookup_conflicts"]:
    QUERIES[_name] = (getattr(entity_databases, _name), getattr(entity_databases, _name.upper() + "_SQL"))
for _name in ["journal_number_repair", "audit_payment_sample", "payment_bursts", "similar_payee_names", "circular_postings"]:
    QUERIES[_name] = (getattr(audit, _name), getattr(audit, _name.upper() + "_SQL"))
for _name in ["unbalanced_journal_documents", "orphan_journal_lines", "journal_headers_without_lines",
              "duplicate_journal_headers", "unlabelled_accounts", "unmapped_legacy_codes",
              "units_missing_from_reference", "late_dated_journal_entries", "invalid_side_flags",
              "opening_balance_reconciliation"]:
    QUERIES[_name] = (getattr(quality, _name), getattr(quality, _name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, scale):
    fn, sql = QUERIES[name]
    folder = data_dir(scale)
    assert_same_rows(fn(spark, folder), sql, folder)
