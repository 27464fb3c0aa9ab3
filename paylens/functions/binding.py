"""Let-bindings for reusing an intermediate value within a single column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, inline, transform


def chain_expressions(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` to ``value`` in order, evaluating each result once no matter how often it is referenced.

    Wide parsers need this. As plain projections, they are inlined into every filter during predicate
    pushdown, and their generated method grows too large for the JVM to compile.
    """
    wrapped = array(value)
    for step in steps:
        wrapped = transform(wrapped, step)
    return get(wrapped, 0)


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns without re-evaluating it for each field."""
    return inline(array(struct_col))
