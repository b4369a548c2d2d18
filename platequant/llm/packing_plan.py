"""Histogram packing by non-negative least squares (Krell, Kosec, Perez and Fitzgibbon, 2021).

A recipe is a short list of lengths that fills a window exactly. The plan gives each recipe a repeat count so that
the required pieces match the histogram as closely as possible. Planning cost depends only on the window size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Recipe = tuple[int, ...]
_TOLERANCE = 1e-10


def generate_recipes(
    total: int, max_depth: int, max_length: int | None = None
) -> Iterator[Recipe]:
    """Yield every integer partition of ``total`` into at most ``max_depth`` lengths, in descending order."""
    for first in range(min(total, max_length or total), (total - 1) // max_depth, -1):
        if first == total:
            yield (first,)
        else:
            yield from (
                (first, *rest)
                for rest in generate_recipes(total - first, max_depth - 1, first)
            )


def plan_recipes(histogram: np.ndarray, max_depth: int) -> list[tuple[Recipe, int]]:
    """Return recipes with integer repeat counts that never exceed the available pieces of any length.

    ``histogram[n]`` is the number of pieces of length ``n``, up to the window size. Repeats that need an unavailable
    length would add padding, so they are dropped and their other pieces remain unassigned.
    """
    window = len(histogram) - 1
    recipes = np.array(
        [
            recipe + (0,) * (max_depth - len(recipe))
            for recipe in generate_recipes(window, max_depth)
        ]
    )
    repeats = solve_repeats(recipes, histogram)
    remaining, plan = histogram.tolist(), []
    for row in sorted(np.flatnonzero(repeats), key=lambda row: -repeats[row]):
        recipe = tuple(length for length in recipes[row].tolist() if length)
        count = min(
            round(repeats[row]),
            *(
                remaining[length] // n_required
                for length, n_required in Counter(recipe).items()
            ),
        )
        for length in recipe:
            remaining[length] -= count
        if count:
            plan.append((recipe, count))
    return plan


def solve_repeats(recipes: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts by non-negative least squares, using the Lawson-Hanson active set method.

    Each row of ``recipes`` is a zero-padded recipe. The matrix is built only for the selected recipes,
    which never outnumber the lengths.
    """
    scale = max(1, histogram.max())
    target = histogram[1:] / scale
    selected, repeats, matrix = (
        np.empty(0, np.int64),
        np.empty(0),
        np.empty((0, len(target))),
    )
    columns = np.ascontiguousarray(recipes.T)
    for _ in range(10 * len(histogram)):
        gains = np.append(0, target - repeats @ matrix).take(columns).sum(axis=0)
        best = gains.argmax()
        if gains[best] <= _TOLERANCE or best in selected:
            break
        selected, repeats = np.append(selected, best), np.append(repeats, 0)
        matrix = np.vstack(
            [matrix, np.bincount(recipes[best], minlength=len(histogram))[1:]]
        )
        while (
            unconstrained := np.linalg.solve(matrix @ matrix.T, matrix @ target)
        ).min() <= 0:
            infeasible = np.flatnonzero(unconstrained <= 0)
            steps = repeats[infeasible] / np.maximum(
                repeats[infeasible] - unconstrained[infeasible], np.finfo(float).tiny
            )
            repeats += steps.min() * (unconstrained - repeats)
            selected, repeats, matrix = (
                np.delete(a, infeasible[steps.argmin()], axis=0)
                for a in (selected, repeats, matrix)
            )
        repeats = unconstrained
    solution = np.zeros(len(recipes))
    solution[selected] = scale * repeats
    return solution
