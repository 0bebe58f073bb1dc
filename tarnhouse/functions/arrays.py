"""Statistics for numeric array columns. Null elements are ignored."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    from_json,
    get,
    lit,
    sort_array,
    try_divide,
    zeroifnull,
)

from tarnhouse.functions.binding import let


def array_count(values: Column | str) -> Column:
    """Count the non-null elements."""
    return array_size(array_compact(values))


def array_mean(values: Column | str) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + zeroifnull(x))
    return try_divide(total, array_count(values))


def array_median(values: Column | str) -> Column:
    """Return the median, averaging the middle two values for an even count, or null if there are no values."""

    def median_of_sorted(sorted_values: Column) -> Column:
        count = array_size(sorted_values)
        lower, upper = (
            get(sorted_values, (n / 2).cast("int")) for n in (count - 1, count)
        )
        return (lower + upper) / 2

    return let(sort_array(array_compact(values)), median_of_sorted)


def constant_array(values: np.ndarray) -> Column:
    """Embed a NumPy array of any shape in the plan as one constant, avoiding a literal expression per element."""
    return from_json(
        lit(json.dumps(values.tolist())),
        "ARRAY<" * values.ndim + "DOUBLE" + ">" * values.ndim,
    )
