"""Column expressions for the interpolated next-word score.

With k2 = k(N2) and k3 = k(N3):

    prob = k3*(N3/C2) + (1-k3)*k2*(N2/C1) + (1-k3)*(1-k2)*(N1/C0)

Two weight functions are supported:

* ``compat``: ``ln(N+1) + 1/(ln(N+1) + 2)``, the weight existing knowledge bases
  were scored with. It exceeds 1 for every positive count, so the bigram term
  turns negative and many scores leave [0, 1]. It is the default, so that
  rebuilt knowledge bases match existing ones.
* ``published``: ``(ln(N+1) + 1)/(ln(N+1) + 2)``, the weight of Thede and
  Harper's second-order HMM (ACL 1999). It lies in [0.5, 1) and is the
  better choice for real prediction.

Ratios with a zero denominator are null, so the score is null and the range
filter drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_MODES = ("compat", "published")


def weight(n: Column, mode: str = "compat") -> Column:
    """Interpolation weight k(N) for a count column ``n``."""
    ln = F.log(n + F.lit(1))
    if mode == "compat":
        return ln + F.lit(1) / (ln + F.lit(2))
    if mode == "published":
        return (ln + F.lit(1)) / (ln + F.lit(2))
    raise ValueError(f"unknown weight mode {mode!r}; expected one of {WEIGHT_MODES}")


def score(
    k2: Column, k3: Column, n1: Column, n2: Column, n3: Column,
    c0: Column, c1: Column, c2: Column,
) -> Column:
    """The interpolated score, evaluated left to right in doubles."""
    one = F.lit(1)
    return (
        k3 * F.try_divide(n3, c2)
        + (one - k3) * k2 * F.try_divide(n2, c1)
        + (one - k3) * (one - k2) * F.try_divide(n1, c0)
    )


def in_unit_range(prob: Column) -> Column:
    """True when ``prob`` is a number in [0, 1]; false for null and NaN."""
    return F.coalesce(prob.between(0, 1) & ~F.isnan(prob), F.lit(False))


def drop_reason(prob: Column) -> Column:
    """Why the range filter drops a score, or null when it keeps it."""
    return (
        F.when(prob.isNull() | F.isnan(prob), F.lit("undefined"))
        .when(prob < 0, F.lit("negative"))
        .when(prob > 1, F.lit("above_one"))
    )
