"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive named columns for a ``select`` so that downstream filters do not recompute them.

    Spark inlines an expression into every predicate it pushes down, but does not push them below a generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
