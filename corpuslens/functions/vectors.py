"""Vector arithmetic on array columns."""

from collections.abc import Sequence
from math import inf, nan

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    transform,
    zip_with,
)


def is_finite_vector(vector: Column | str, size: Column | int) -> Column:
    """Check that the vector has exactly ``size`` elements and none is null, NaN or infinite."""
    # array_contains returns null instead of false when the array contains a null.
    has_no_null_or_nan = array_contains(vector, nan).eqNullSafe(False)
    is_finite = (array_min(vector) > -inf) & (array_max(vector) < inf)
    return has_no_null_or_nan & (array_size(vector) == size) & is_finite


def weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    """Sum the terms with constant weights, adding pairwise to keep the expression tree shallow."""
    if len(terms) == 1:
        return terms[0] * float(weights[0])
    mid = len(terms) // 2
    return weighted_sum(terms[:mid], weights[:mid]) + weighted_sum(
        terms[mid:], weights[mid:]
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vector columns."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def sum_vectors(vector: Column | str, max_size: int) -> Column:
    """Sum a group's equal-length vectors element-wise, with map-side partial aggregation."""
    sums = array(*[F.sum(get(vector, i)) for i in range(max_size)])
    return F.slice(sums, 1, F.max(array_size(vector)))


def argmax(vector: Column | str) -> Column:
    """Return the 0-based index of the largest element, breaking ties by lowest index."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def densify(indices: Column, values: Column, size: int) -> Column:
    """Convert a non-empty sparse vector with ascending indices to a zero-filled dense vector."""

    def left_pad_with_zeros(value: Column, i: Column) -> Column:
        gap = get(indices, i) - coalesce(get(indices, i - 1), lit(-1)) - 1
        return concat(array_repeat(value * 0, gap), array(value))

    trailing_zeros = array_repeat(
        get(values, 0) * 0, size - 1 - element_at(indices, -1)
    )
    return concat(flatten(transform(values, left_pad_with_zeros)), trailing_zeros)
