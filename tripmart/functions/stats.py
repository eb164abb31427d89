"""Exact outlier tests on integer counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def outside_k_sigma(x: Column, n: Column, total: Column, squares: Column, k: int = 2) -> Column:
    """``x`` strictly outside mean +- k sample standard deviations, decided exactly.

    With m = S/n and s^2 = (nQ - S^2) / (n(n-1)), ``|x - m| > k s`` is equivalent to
    ``(n x - S)^2 (n - 1) > k^2 n (n Q - S^2)``, which only needs integer arithmetic, so a count
    lying exactly on the boundary is never flagged by a rounding error. False when n < 2.
    """
    n_, s_, q_, x_ = (c.cast(_INT) for c in (n, total, squares, x))
    lhs = (n_ * x_ - s_) * (n_ * x_ - s_) * (n_ - 1)
    rhs = F.lit(k * k).cast(_INT) * n_ * (n_ * q_ - s_ * s_)
    return (n >= 2) & (lhs > rhs)
