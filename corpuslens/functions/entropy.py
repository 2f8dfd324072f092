"""Kullback-Leibler (KL) divergence expressions, using natural logarithms."""

from pyspark.sql import Column
from pyspark.sql.functions import log, when


def kl_term(p: Column, q: Column) -> Column:
    """Return ``p * ln(p / q)`` if both are positive, otherwise null (ignored by ``sum``)."""
    return when((p > 0) & (q > 0), p * log(p / q))


def kl_from_counts(kl_term_sum: Column, p_total: Column, q_total: Column) -> Column:
    """Compute KL divergence from the sum of ``kl_term`` over raw counts and the two count totals.

    Normalizing after aggregation avoids joining the totals to every word row. Q must contain every
    word in P; the exact result is then non-negative, so negative rounding errors are clamped to 0.
    """
    return non_negative(kl_term_sum / p_total + log(q_total / p_total))


def non_negative(value: Column) -> Column:
    """Clamp negative values to 0, preserving nulls."""
    return when(value < 0, 0.0).otherwise(value)
