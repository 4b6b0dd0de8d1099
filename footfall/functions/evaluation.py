"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated once per row. Use only as a top-level column.

    Spark inlines a column's expression into every downstream filter on it, including the null
    checks that it infers for joins. A generator acts as an optimization barrier against this.
    """
    return F.explode(F.array(expr))
