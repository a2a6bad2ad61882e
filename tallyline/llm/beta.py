"""Lower quantiles of beta distributions as a column expression."""

import math
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.llm.text import bind_once

_NEWTON_STEPS = 12
_CONVERGENCE_TOLERANCE = 1e-9
_FRACTION_TERMS = 128
# Shift the argument up by this amount so that Stirling's series is accurate to nine digits.
_GAMMA_SHIFT = 8


def lower_quantile(a: Column, b: Column, probability: float) -> Column:
    """Return the ``probability`` quantile of Beta(a, b), for positive shape parameters.

    Uses Newton's method in log-odds space, where the log CDF is concave for all shape parameters,
    so it converges from any initial guess.
    """
    if not 0 < probability <= 0.25:
        raise ValueError("A lower quantile has a chance above 0 and of at most 0.25.")

    def refine_estimate(state: Column, _: Column) -> Column:
        def apply_step(step: Column) -> Column:
            return F.array(state[0] - step, step)

        step = _newton_step(a, b, state[0], probability)
        return F.when(F.abs(state[1]) < _CONVERGENCE_TOLERANCE, state).otherwise(
            bind_once(step, apply_step)
        )

    normal_approx = F.log(a / b) + NormalDist().inv_cdf(probability) * F.sqrt(
        1 / a + 1 / b
    )
    iterations = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS))
    return _sigmoid(
        F.aggregate(iterations, F.array(normal_approx, F.lit(1.0)), refine_estimate)[0]
    )


def _newton_step(a: Column, b: Column, log_odds: Column, probability: float) -> Column:
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)

    def compute_step(log_density: Column) -> Column:
        # The continued fraction converges below the mean; above it, use the upper tail's complement.
        direct = log_density + F.log(_beta_continued_fraction(a, b, _sigmoid(log_odds)))
        complement = F.log1p(
            -F.exp(log_density) * _beta_continued_fraction(b, a, _sigmoid(-log_odds))
        )
        log_cdf = F.when(log_odds < F.log((a + 1) / (b + 1)), direct).otherwise(
            complement
        )
        return bind_once(
            log_cdf,
            lambda log_p: (log_p - math.log(probability)) * F.exp(log_p - log_density),
        )

    return bind_once(
        a * _log_sigmoid(log_odds) + b * _log_sigmoid(-log_odds) - log_beta,
        compute_step,
    )


def _beta_continued_fraction(a: Column, b: Column, value: Column) -> Column:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) by backward recurrence."""

    def evaluate_fraction(x: Column) -> Column:
        def apply_term(acc: Column, n: Column) -> Column:
            m = F.shiftright(n, 1)
            numerator = F.when(n % 2 == 0, m * (b - m)).otherwise(
                -(a + m) * (a + b + m)
            )
            return 1 + numerator * x / ((a + (n - 1)) * (a + n) * acc)

        return F.aggregate(
            F.sequence(F.lit(_FRACTION_TERMS), F.lit(1)), F.lit(1.0), apply_term
        )

    return 1 / (a * bind_once(value, evaluate_fraction))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_sigmoid(log_odds: Column) -> Column:
    return F.least(log_odds, F.lit(0.0)) - F.log1p(F.exp(-F.abs(log_odds)))


def _log_gamma(x: Column) -> Column:
    n = x + _GAMMA_SHIFT
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    shifted = (n - 0.5) * F.log(n) - n + math.log(2 * math.pi) / 2 + correction
    return shifted - F.log(
        reduce(Column.__mul__, (x + offset for offset in range(_GAMMA_SHIFT)))
    )
