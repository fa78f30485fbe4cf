"""Leaderboard submissions: each candidate's place in a ranked list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headliner.functions.arrays import last_position


def candidate_ranks_expr(candidates: Column, ranked: Column) -> Column:
    """1-based last place of each candidate in the ranked list, or ``size + 1`` when absent."""
    return F.transform(candidates, lambda c: F.when(last_position(ranked, c) > 0, last_position(ranked, c))
                       .otherwise(F.size(ranked) + F.lit(1)).cast("int"))


def candidate_ranks(rows: DataFrame, ranked_col: str = "ranked") -> DataFrame:
    return rows.select("run_id", "impression_id", candidate_ranks_expr(F.col("candidates"), F.col(ranked_col))
                       .alias("ranks"))


def submission_line(impression_id: Column, ranks: Column) -> Column:
    """``<impression_id> [r1,r2,...]``."""
    return F.concat(impression_id, F.lit(" ["), F.array_join(ranks.cast("array<string>"), ","), F.lit("]"))


def submission_lines(rows: DataFrame, ranked_col: str = "ranked", keep: tuple[str, ...] = ()) -> DataFrame:
    ranks = candidate_ranks_expr(F.col("candidates"), F.col(ranked_col))
    return rows.select(*keep, "impression_id", submission_line(F.col("impression_id"), ranks).alias("line"))
