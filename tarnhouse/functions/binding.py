"""Let bindings that avoid repeated evaluation of expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it.

    Reusing a column duplicates its expression. Spark only eliminates common subexpressions in generated code,
    and neither JSON parsers nor lambdas support codegen. A lambda argument is always evaluated just once.
    """
    return get(transform(array(value), body), 0)
