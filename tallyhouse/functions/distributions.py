"""Tail probabilities for significance tests.

Spark SQL has no distribution functions, so these call Apache Commons Math, which ships with Spark.
The calls use reflection, so apply them to aggregated rows rather than fact tables. Null inputs return null.
"""

from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-12

_NEWTON_STEPS = 30


def _special(function_name: str, *args: Column | float) -> Column:
    class_name, method_name = function_name.split(".")
    double_args = [F.lit(arg).cast("double") for arg in args]
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.try_reflect(java_class, F.lit(method_name), *double_args).cast("double")


def normal_upper_tail(z: Column) -> Column:
    """Return P(Z >= z) for a standard normal Z."""
    return _special("Erf.erfc", z / sqrt(2)) / 2


def normal_critical_value(confidence: float) -> float:
    return NormalDist().inv_cdf((1 + confidence) / 2)


def student_two_sided_tail(t: Column, dof: Column) -> Column:
    """Return P(|T| >= |t|) for Student's t-distribution with `dof` degrees of freedom."""
    return _special("Beta.regularizedBeta", dof / (dof + t * t), dof / 2, 0.5)


def student_critical_value(confidence: float, dof: Column) -> Column:
    """Return the critical value t such that P(|T| <= t) = confidence.

    Newton's method starts from the normal critical value. That is a lower bound and the tail is convex,
    so the iteration converges without overshooting.
    """

    def newton_step(t: Column, _step: Column) -> Column:
        log_beta = _special("Beta.logBeta", dof / 2, 0.5)
        log_kernel = -(dof + 1) / 2 * F.log1p(t * t / dof)
        density = F.exp(log_kernel - log_beta) / F.sqrt(dof)
        return t + (student_two_sided_tail(t, dof) - (1 - confidence)) / (2 * density)

    steps = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS))
    return F.aggregate(steps, F.lit(normal_critical_value(confidence)), newton_step)


def binomial_two_sided_tail(count_a: Column, count_b: Column) -> Column:
    """Return the exact two-sided binomial p-value for two counts, assuming equally likely outcomes."""
    smaller = F.least(count_a, count_b)
    larger = F.greatest(count_a, count_b)
    p_value = 2 * _special("Beta.regularizedBeta", 0.5, larger, smaller + 1)
    return F.when(larger - smaller <= 1, 1.0).otherwise(p_value)


def zero_negligible_p_value(p_value: Column) -> Column:
    """Replace p-values below `MIN_P_VALUE` with 0."""
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
