"""Avoid evaluating an expensive expression multiple times per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so downstream filters and lambdas reuse its result.

    Catalyst inlines the definition of a projected column into each filter that it pushes down, so
    a parser may run once per predicate. It never inlines the output of a generator.
    """
    return explode(array(expr))
