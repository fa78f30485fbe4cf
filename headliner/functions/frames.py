"""Small DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a scalar result) to every row of ``df``.

    The row is computed once and its values become typed literals, so the
    plan of ``df`` gains no join at all.  An empty table empties ``df``, as
    an inner join would.
    """
    row = one_row.first()
    fields = one_row.schema.fields
    if row is None:
        return df.where(F.lit(False)).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in fields])


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are costly to compute and that several later expressions or filters read.

    Filters move below a plain selection and take its expressions with them,
    which then run again for each use; they stay above a generated row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
