"""The exact binomial test as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.llm.text import index_range

# The largest integer whose factorial fits in 64 bits.
_EXACT_FACTORIALS = 20


def lower_tail_p_value(successes: Column, trials: Column, rate: float) -> Column:
    """Return the lower-tail p-value under the null hypothesis that the true rate is >= ``rate``.

    Returns 1 unless there are fewer successes than expected. Terms are summed from ``successes``
    downwards, where they decay faster than a normal density, until negligible at double precision.
    """
    log_pmf = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )

    def add_term(acc: Column, step: Column) -> Column:
        term = (
            acc["term"]
            * (successes - step)
            / (trials - successes + step + 1)
            * ((1 - rate) / rate)
        )
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    steps = index_range(
        F.least(successes, F.ceil(12 * F.sqrt(successes)) + 50).cast("int")
    )
    initial_state = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    series = F.aggregate(steps, initial_state, add_term)
    return F.when(
        successes < trials * rate, F.exp(log_pmf) * series["total"]
    ).otherwise(1.0)


def _log_factorial(number: Column) -> Column:
    """Compute log(n!), using Stirling's series (accurate to 12 digits) above the exact range."""
    n = number.cast("double")
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + correction
    exact = F.log(F.factorial(number.cast("int")))
    return F.when(number <= _EXACT_FACTORIALS, exact).otherwise(stirling)
