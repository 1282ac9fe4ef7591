"""Relational building blocks shared by the reports."""

from pundi.operators.dimensions import (
    account_dimension,
    broadcastable,
    code_names,
    crosswalk,
    current_years,
    fiscal_context,
    in_years,
    owner,
    with_account_names,
    with_code_names,
    with_contra_names,
    with_unit_names,
)
from pundi.operators.documents import (
    flatten_lines,
    journal_line_pairs,
    journal_pairs,
    journal_pairs_by_entity,
    without_closing_journals,
)
from pundi.operators.joins import broadcast_if_small, lookup, spread_outer_join
from pundi.operators.parts import deal_by_entity, part_counts, part_of

__all__ = [
    "account_dimension", "broadcastable", "code_names", "crosswalk", "current_years", "fiscal_context", "in_years",
    "owner", "with_account_names", "with_code_names", "with_contra_names", "with_unit_names", "flatten_lines",
    "journal_line_pairs", "journal_pairs", "journal_pairs_by_entity", "without_closing_journals", "broadcast_if_small",
    "lookup", "spread_outer_join", "deal_by_entity", "part_counts", "part_of",
]
