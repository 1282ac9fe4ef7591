"""Column expressions shared by the reports; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pundi.sources.schemas import MONEY


def money(c: Column | str) -> Column:
    """Cast to the decimal type of every summed amount."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def total(c: Column | str) -> Column:
    """Sum ignoring NULL, 0 when no value is present, as ``decimal(38,4)``."""
    return F.coalesce(F.sum(c), zero()).cast(MONEY)


def signed_towards(side_flag: Column, amount: Column, side: str) -> Column:
    """The amount when the flag names ``side``, negated for any other flag.

    A NULL flag gives NULL, so such a row adds nothing to a sum but still
    keeps its key; flags are compared exactly (``'d'`` and ``'K '`` are not
    ``'D'`` or ``'K'``).
    """
    return F.when(side_flag == F.lit(side), amount).when(side_flag.isNotNull(), -amount)


def net_towards(debet: Column, kredit: Column, side: str) -> Column:
    """Debit minus credit for side ``'D'``, credit minus debit for ``'K'``."""
    return debet - kredit if side == "D" else kredit - debet


def normal_side_balance(saldonorm: Column, debet: Column, kredit: Column) -> Column:
    """Net movement towards the account's normal side; NULL for any other side."""
    return (F.when(saldonorm == F.lit("D"), debet - kredit)
            .when(saldonorm == F.lit("K"), kredit - debet))


def strip_punctuation(c: Column) -> Column:
    """Remove every Unicode punctuation character; spaces and symbols such as
    ``+`` and ``$`` stay."""
    return F.regexp_replace(c, r"\p{P}", "")


def entity_label(nm_pemda: Column) -> Column:
    """Text after the first space, lower-cased; NULL when there is no space."""
    pos = F.instr(nm_pemda, " ")
    return F.when(pos > 0, F.lower(nm_pemda.substr(pos + 1, F.length(nm_pemda))))


def entity_folder(label: Column) -> Column:
    """The label with every space replaced by an underscore."""
    return F.translate(label, " ", "_")


def rupiah(amount: Column) -> Column:
    """Amount as rupiah text: ``Rp1,234.50``, ``-Rp1,234.50``, ``Rp0.00``.

    Rounds half away from zero to two decimals before formatting, since
    ``format_number`` alone rounds half to even. NULL stays NULL.
    """
    rounded = F.round(amount, 2)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNotNull(),
                  F.concat(sign, F.lit("Rp"), F.format_number(F.abs(rounded), 2)))


def calendar_month(ts: Column) -> Column:
    """``'YYYY-MM'`` of a timestamp; NULL for NULL."""
    return F.date_format(ts, "yyyy-MM")


def lines_total(lines: Column) -> Column:
    """Sum of the non-NULL ``nilai`` of a document's detail lines, 0 if none.

    Runs over the nested array in place, without exploding the lines.
    """
    start = zero()
    summed = F.aggregate(lines, start,
                         lambda acc, x: (acc + F.coalesce(x["nilai"], zero())).cast(MONEY))
    return F.coalesce(summed, zero())


def any_true(*flags: Column) -> Column:
    """True when any flag is true; NULL counts as false."""
    out = F.lit(False)
    for flag in flags:
        out = out | F.coalesce(flag, F.lit(False))
    return out
