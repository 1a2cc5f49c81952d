"""Helpers for evaluating an expensive expression only once per row.

Catalyst inlines an expression wherever its alias is referenced. Subexpression elimination does not
apply inside filters, conditional branches and lambdas, so the same regex can run many times.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap an expression for ``select`` or ``withColumn`` so downstream filters do not recompute it."""
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once regardless of how often it is referenced."""
    return F.transform(F.array(expr), lambda x: body(x))[0]
