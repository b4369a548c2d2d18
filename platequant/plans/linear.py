"""Solve the normal equations of a regression whose number of unknowns depends on the data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from platequant.functions.columns import alias_columns
from platequant.plans.workspace import checkpoint, scratch_table

MAX_UNKNOWNS_IN_ONE_TASK = 1000
_RESIDUAL_REDUCTION = 1e-24


def solve_positive_definite(
    entries: DataFrame, max_unknowns_in_one_task: int = MAX_UNKNOWNS_IN_ONE_TASK
) -> DataFrame:
    """Solve ``A x = b`` for a sparse, symmetric, positive definite ``A``, returning columns ``i`` and ``x``.

    ``entries`` is the matrix in coordinate format: one row per non-zero value ``a``, with string row and column
    labels ``i`` and ``j``. Diagonal entries also hold their row's right-hand side ``b``.
    """
    entries = checkpoint(entries)
    if entries.where("i = j").count() <= max_unknowns_in_one_task:
        return entries.groupBy().applyInPandas(_solve_directly, "i string, x double")
    return _conjugate_gradients(entries)


def _solve_directly(entries: pd.DataFrame) -> pd.DataFrame:
    matrix = entries.pivot(index="i", columns="j", values="a").fillna(0.0)
    rhs = entries[entries["i"] == entries["j"]].set_index("i")["b"].loc[matrix.index]
    return pd.DataFrame({"i": matrix.columns, "x": np.linalg.solve(matrix, rhs)})


def _conjugate_gradients(entries: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, storing each vector as a column of one DataFrame."""
    state = entries.where("i = j").selectExpr(
        "i", "a AS diagonal", "0D AS x", "b AS residual", "b / a AS direction"
    )
    norm_sq = initial_norm_sq = _collect_sum(state, "residual * residual / diagonal")
    # In exact arithmetic, convergence takes at most one iteration per unknown.
    iterations_left = 2 * state.count() + 10
    while norm_sq > initial_norm_sq * _RESIDUAL_REDUCTION:
        if not (iterations_left := iterations_left - 1):
            raise ArithmeticError(
                "the equations do not converge, so their matrix is not positive definite"
            )
        products = entries.join(state.selectExpr("i AS j", "direction"), "j")
        state = scratch_table(
            state.join(
                products.groupBy("i").agg(*alias_columns(image="sum(a * direction)")),
                "i",
            )
        )
        step_size = norm_sq / _collect_sum(state, "direction * image")
        updates = {
            "x": state.x + step_size * state.direction,
            "residual": state.residual - step_size * state.image,
        }
        state = state.withColumns(updates)
        norm_sq, prev_norm_sq = (
            _collect_sum(state, "residual * residual / diagonal"),
            norm_sq,
        )
        direction = (
            state.residual / state.diagonal + norm_sq / prev_norm_sq * state.direction
        )
        state = state.withColumn("direction", direction).drop("image")
    return state.select("i", "x")


def _collect_sum(df: DataFrame, expression: str) -> float:
    return df.selectExpr(f"sum({expression})").first()[0]
