"""Row-level money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(amount: Column | str) -> Column:
    """Sum of money amounts that is the same for every order of rows.

    Sums of doubles differ in their last bits with the order, which can put
    a total on the wrong side of a threshold taken from the same totals.
    Amounts are added as decimals with nine places instead; use the result
    as a decimal in further sums and cast it to double at the end.  NULL,
    NaN and infinite amounts are skipped; NULL when none is left.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(a.cast("decimal(28,9)"))


def net_amount(deposit: Column | str, withdrawal: Column | str,
               nulls: str = "propagate") -> Column:
    """Deposit minus withdrawal.

    ``propagate``: NULL when either side is NULL.  ``zero``: a NULL side
    counts as 0.
    """
    d = F.col(deposit) if isinstance(deposit, str) else deposit
    w = F.col(withdrawal) if isinstance(withdrawal, str) else withdrawal
    if nulls == "propagate":
        return d - w
    if nulls == "zero":
        return F.coalesce(d, F.lit(0.0)) - F.coalesce(w, F.lit(0.0))
    raise ValueError(f"nulls must be 'propagate' or 'zero', not {nulls!r}")
