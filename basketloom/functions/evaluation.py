"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so downstream filters do not recompute it.

    The optimizer inlines a projected expression into every filter that references it, but does not
    inline generator output.
    """
    return explode_outer(array(expression))
