"""Column expressions over short arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, expr, lit, transform, zip_with


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda x: func(x))[0]


def _array_sql(values: Iterable[float]) -> str:
    literals = (f"{float(value)!r}D" for value in values)
    return f"array({', '.join(literals)})"


def matrix_literal(rows: Iterable[Iterable[float]]) -> Column:
    """Build an ``array<array<double>>`` literal, which may be empty."""
    return expr(f"array({', '.join(map(_array_sql, rows))})").cast(
        "array<array<double>>"
    )


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))
