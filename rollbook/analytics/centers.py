"""Reports that compare centers by student progress."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    grouping_id,
    lit,
    struct,
    year,
)

from rollbook.analytics.tracks import monthly_levels, moves, with_previous_level
from rollbook.operators.keys import null_safe_join
from rollbook.operators.ordering import with_row_number, rank_descending
from rollbook.schemas import STUDENT_KEY, TRACK_KEY
from rollbook.workspace import materialize, materialize_to_parquet

# Bucket width used when ranking centers, in levels per year.
_RANK_BAND = 0.01
# Solver convergence tolerance, relative to the initial residual norm.
_TOLERANCE = 1e-10


def progress_rollup(progress: DataFrame) -> DataFrame:
    """Roll up student counts, mean level and level drops by center, subject and month."""
    return (
        with_previous_level(monthly_levels(progress))
        .rollup("center", "subject", "progress_date")
        .agg(
            (3 - bit_count(grouping_id())).alias("group_depth"),
            count("*").alias("track_months"),
            count_distinct(struct(*STUDENT_KEY)).alias("students"),
            avg("lvs").alias("mean_lvs"),
            expr("count_if(lvs < prev_lvs) AS drops"),
        )
        .selectExpr("group_depth", "* EXCEPT (group_depth)")
    )


def gain_ranking(progress: DataFrame) -> DataFrame:
    """Rank centers within each year and subject by their students' annualized level gain."""
    partition_cols = ("progress_year", "subject")
    rates = materialize(
        monthly_levels(progress)
        .groupBy(*TRACK_KEY, year("progress_date").alias("progress_year"))
        .agg(
            expr("max_by(lvs, progress_date) - min_by(lvs, progress_date) AS gain"),
            expr("month(max(progress_date)) - month(min(progress_date)) AS span"),
        )
        .filter("span > 0")
        .groupBy(*partition_cols, "center")
        .agg(
            count("*").alias("tracks"),
            expr("12 * sum(gain) / sum(span) AS levels_per_year"),
        )
    )
    return rank_descending(
        rates, partition_cols, "levels_per_year", "center_rank", _RANK_BAND
    )


def pace_effects(progress: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute each center's mean monthly gain, both raw and adjusted for its students' levels.

    Gain is modelled as the global mean plus a center effect plus a level effect, fitted by ridge
    regression. Given the level effects, each center effect has a closed form. Only the level
    effects are solved for, with one pass per iteration, so per-center data stays on the executors.
    """
    cells = materialize_to_parquet(
        moves(monthly_levels(progress))
        .groupBy("center", struct("subject", "prev_lvs").alias("level"))
        .agg(count("*").alias("moves"), expr("sum(lvs - prev_lvs) AS gain"))
    )
    global_mean, num_levels = cells.selectExpr(
        "coalesce(sum(gain) / sum(moves), 0)", "count(DISTINCT level)"
    ).first()
    levels = with_row_number(cells.select("level").distinct(), (), "level_no", start=0)
    centers = materialize(
        null_safe_join(cells, levels, ["level"])
        .withColumn("excess", col("gain") - col("moves") * global_mean)
        .groupBy("center")
        .agg(
            expr(
                "collect_list(struct(int(level_no) AS level_no, moves, excess)) AS cells"
            ),
            *(F.sum(name).alias(name) for name in ("moves", "gain", "excess")),
            (F.sum("moves") + float(penalty)).alias("weight"),
        )
    )

    def sum_by_level(term_sql: str, effects: np.ndarray) -> np.ndarray:
        exploded = centers.withColumn("explained", _explained_gain(effects)).selectExpr(
            "*", "explode(cells) AS cell"
        )
        sums = exploded.groupBy("cell.level_no").agg(F.sum(expr(term_sql))).collect()
        return np.array([total for _, total in sorted(sums)])

    zeros = np.zeros(num_levels)
    diagonal = sum_by_level("cell.moves", zeros) + penalty
    effects = _solve_conjugate_gradient(
        lambda vector: diagonal * vector
        - sum_by_level("cell.moves * explained / weight", vector),
        diagonal,
        sum_by_level("cell.excess - cell.moves * excess / weight", zeros),
    )
    adjusted = (col("excess") - _explained_gain(effects)) / col("weight") + global_mean
    return centers.select(
        "center",
        "moves",
        expr("gain / moves AS raw_gain"),
        adjusted.alias("adjusted_gain"),
    )


def _explained_gain(level_effects: np.ndarray) -> Column:
    """Return the portion of a center's total gain explained by the level effects."""
    effects = from_json(lit(json.dumps(level_effects.tolist())), "array<double>")
    return aggregate(
        "cells", lit(0.0), lambda acc, cell: acc + cell.moves * effects[cell.level_no]
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, using its approximate `diagonal` as a preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(rhs):
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return solution
