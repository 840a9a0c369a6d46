"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    The optimiser may inline a plain alias into a lambda, which then recomputes it for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
