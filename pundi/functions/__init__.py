"""Column expressions used by the reports."""

from pundi.functions.expressions import (
    any_true,
    calendar_month,
    entity_folder,
    entity_label,
    lines_total,
    money,
    net_towards,
    normal_side_balance,
    rupiah,
    signed_towards,
    strip_punctuation,
    total,
    zero,
)

__all__ = [
    "any_true", "calendar_month", "entity_folder", "entity_label", "lines_total", "money",
    "net_towards", "normal_side_balance", "rupiah", "signed_towards", "strip_punctuation",
    "total", "zero",
]
