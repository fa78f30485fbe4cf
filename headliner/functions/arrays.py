"""Array expressions shared by the operators (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def empty_ints() -> Column:
    return F.array().cast("array<int>")


def empty_doubles() -> Column:
    return F.array().cast("array<double>")


def recent(history: Column, n: int) -> Column:
    """The last ``n`` entries of a list, in order (all of them if fewer).

    ``slice(a, -n, n)`` is empty for lists shorter than n, hence the explicit
    start position.
    """
    if n < 1:
        raise ValueError("the history limit must be at least 1")
    return F.slice(history, F.greatest(F.lit(1), F.size(history) - F.lit(n) + F.lit(1)), F.lit(n))


def recency_weights(history: Column, decay: float = 0.9) -> Column:
    """Weight ``decay ** (L - 1 - i)`` for entry i of a list of length L; newest is 1.0."""
    return F.transform(history, lambda _x, i: F.pow(F.lit(float(decay)),
                                                    (F.size(history) - F.lit(1) - i).cast("double")))


def last_position(values: Column, item: Column) -> Column:
    """1-based position of the last occurrence of ``item`` in ``values``, 0 if absent."""
    p = F.array_position(F.reverse(values), item)
    return F.when(p == 0, F.lit(0)).otherwise(F.size(values) - p + F.lit(1)).cast("int")


def label_of(candidates: Column, labels: Column, item: Column) -> Column:
    """Label at the last place of ``item`` among the candidates (null if absent)."""
    return F.get(labels, last_position(candidates, item) - F.lit(1))


def clicked(candidates: Column, labels: Column) -> Column:
    """Candidates labelled 1, in shown order, repeats kept."""
    return F.transform(
        F.filter(F.arrays_zip(candidates.alias("c"), labels.alias("l")), lambda z: z["l"] == 1),
        lambda z: z["c"])


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length numeric arrays, as a double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def sum_squares(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def pipe_join(values: Column) -> Column:
    """Join list elements with '|'; an empty list gives ''."""
    return F.array_join(values.cast("array<string>"), "|")


def pipe_split(text: Column) -> Column:
    """Inverse of :func:`pipe_join`: '' or null gives []."""
    return F.when(text.isNull() | (text == ""), empty_strings()).otherwise(F.split(text, r"\|", -1))
