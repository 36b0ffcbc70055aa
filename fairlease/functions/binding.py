"""Let bindings for intermediate values within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Reusing a Column directly re-evaluates it at every use."""
    return get(transform(array(value), body), 0)
