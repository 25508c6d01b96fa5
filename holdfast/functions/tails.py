"""Tail probabilities missing from Spark SQL, computed on one aggregated statistic per feature."""

import math
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

_PRECISION = 1e-15


def normal_tail(z: float) -> float:
    """Return the two-sided tail probability of a standard normal variable."""
    return math.erfc(abs(z) / math.sqrt(2))


def kolmogorov_tail(x: float) -> float:
    """Return the asymptotic upper tail of the two-sided Kolmogorov-Smirnov statistic."""
    if x < 0.1:
        return 1.0
    series = math.fsum(
        (-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 101)
    )
    return min(1.0, 2 * series)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper tail, computed as a regularised incomplete gamma function."""
    if statistic <= 0 or dof == 0:
        return 1.0
    shape, x = dof / 2, statistic / 2

    def term(power: float) -> float:
        return math.exp(power * math.log(x) - x - math.lgamma(power + 1))

    # Terms peak where the power equals x, so sum the side of `shape` on which they only decrease.
    use_upper_tail = x > shape
    total = math.erfc(math.sqrt(x)) if use_upper_tail and dof % 2 else 0.0
    for power in count(shape - 1, -1) if use_upper_tail else count(shape):
        if power < 0 or term(power) <= _PRECISION * total:
            break
        total += term(power)
    return total if use_upper_tail else 1 - total


def _tail(test: str, statistic: float | None, dof: int | None) -> float | None:
    if statistic is None:
        return None
    if test == "chi_square":
        return chi_square_tail(statistic, dof)
    return kolmogorov_tail(statistic) if test == "ks" else normal_tail(statistic)


def p_value(test: str, statistic: str, dof: str = "0") -> Column:
    """Compute a statistic's p-value, where `test` evaluates to 'ks', 'chi_square' or 'z_test'."""

    @arrow_udf("double")
    def compute_p_values(
        tests: pa.Array, statistics: pa.Array, dofs: pa.Array
    ) -> pa.Array:
        rows = zip(tests.to_pylist(), statistics.to_pylist(), dofs.to_pylist())
        return pa.array([_tail(*row) for row in rows], pa.float64())

    return compute_p_values(expr(test), expr(statistic), expr(dof))
