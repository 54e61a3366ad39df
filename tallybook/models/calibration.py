"""Calibration of odds-implied probabilities against observed win rates."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from tallybook.functions.expressions import (
    Columns,
    to_select_exprs,
    is_in,
    literal,
    to_aliased_columns,
)
from tallybook.functions.filters import IS_CLOSED
from tallybook.session import materialise
from tallybook.sources.inputs import Inputs

TOLERANCE = 1e-8
MAX_STEPS = 200


@dataclass
class _NewtonSolver:
    """Newton's method solver for one channel's intercept and slope. Halves any step that lowers the likelihood.

    ``x`` is centred on ``centre`` to keep the system well-conditioned when all prices are close together.
    """

    centre: float
    trial: np.ndarray = field(default_factory=lambda: np.zeros(2))
    best: np.ndarray = field(default_factory=lambda: np.zeros(2))
    best_likelihood: float = -np.inf
    converged: bool = False

    def advance(self, stats: Row) -> None:
        if stats.likelihood < self.best_likelihood - 1e-10 * abs(self.best_likelihood):
            self.trial = (self.trial + self.best) / 2
            return
        self.best, self.best_likelihood = self.trial, stats.likelihood
        step = np.linalg.solve(
            [[stats.h0, stats.h1], [stats.h1, stats.h2]], [stats.g0, stats.g1]
        )
        self.trial = self.best + step
        self.converged = bool(
            np.all(np.abs(step) <= TOLERANCE * (1 + np.abs(self.trial)))
        )


def _coefficient_columns(solvers: dict[str, _NewtonSolver]) -> Columns:
    """Build expressions that look up each row's centre and trial coefficients by channel.

    Map literals let the values change between iterations without changing Spark's generated code.
    """
    params_by_channel = {
        channel: (solver.centre, *solver.trial) for channel, solver in solvers.items()
    }

    def build_lookup_expr(index: int) -> str:
        pairs = [
            f"{literal(channel)}, {float(params[index])!r}D"
            for channel, params in params_by_channel.items()
        ]
        return f"map({', '.join(pairs)})[channel]" if pairs else "double(NULL)"

    return {
        name: build_lookup_expr(index)
        for index, name in enumerate(["centre", "level", "slope"])
    }


def _likelihood_sums(
    outcomes: DataFrame, solvers: dict[str, _NewtonSolver]
) -> list[Row]:
    """Compute each channel's log-likelihood, gradient ``g`` and negative Hessian ``h`` at the trial coefficients."""
    residual = "(wins - legs / (1 + exp(-z)))"
    weight = "legs / ((1 + exp(-z)) * (1 + exp(z)))"
    aggregates = {
        "likelihood": "sum(wins * z - legs * (greatest(z, 0) + log1p(exp(-abs(z)))))",
        **{
            f"g{power}": f"sum({residual} * pow(x - centre, {power}))"
            for power in range(2)
        },
        **{
            f"h{power}": f"sum({weight} * pow(x - centre, {power}))"
            for power in range(3)
        },
    }
    return (
        outcomes.filter(is_in("channel", solvers))
        .selectExpr("*", *to_select_exprs(_coefficient_columns(solvers)))
        .selectExpr("*", "level + slope * (x - centre) AS z")
        .groupBy("channel")
        .agg(*to_aliased_columns(aggregates))
        .collect()
    )


def fit_logistic_lines(outcomes: DataFrame) -> DataFrame:
    """Fit a logistic regression ``intercept`` and ``slope`` per ``channel`` from ``legs`` and ``wins`` counts by ``x``.

    Each iteration updates all channels in one pass and collects six sums per channel. The coefficients are null
    unless wins and losses overlap in ``x``, since no unique finite maximum-likelihood estimate exists otherwise.
    """
    outcomes = materialise(outcomes)
    win_x = "if(wins > 0, x, NULL)"
    loss_x = "if(wins < legs, x, NULL)"
    aggregates = {
        "legs": "sum(legs)",
        "wins": "sum(wins)",
        "mean_x": "sum(legs * x) / sum(legs)",
        "overlaps": f"min({win_x}) < max({loss_x}) AND min({loss_x}) < max({win_x})",
    }
    channel_summary = outcomes.groupBy("channel").agg(*to_aliased_columns(aggregates))
    solvers = {
        row.channel: _NewtonSolver(row.mean_x)
        for row in channel_summary.filter("overlaps").collect()
    }

    for _ in range(MAX_STEPS):
        unconverged = {
            channel: solver
            for channel, solver in solvers.items()
            if not solver.converged
        }
        if not unconverged:
            fitted = channel_summary.selectExpr(
                "*", *to_select_exprs(_coefficient_columns(solvers))
            )
            return fitted.selectExpr(
                "channel",
                "legs",
                "wins",
                "level - slope * centre AS intercept",
                "slope",
            )
        for stats in _likelihood_sums(outcomes, unconverged):
            unconverged[stats.channel].advance(stats)
    raise RuntimeError(f"The fit didn't converge in {MAX_STEPS} steps.")


def price_calibration_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a per-channel logistic regression of single-bet outcomes on price-implied log odds.

    Fair prices would give intercept 0 and slope 1. The legs are scanned once and pre-aggregated by price.
    """
    is_decided_single = f"{IS_CLOSED} AND bet_result IN ('won', 'lost') AND leg_numbers = 1 AND NOT cashed_out"
    outcomes = (
        Inputs(spark, source)
        .legs()
        .filter(f"{is_decided_single} AND leg_price > 1")
        .groupBy("channel", "leg_price")
        .agg(
            *to_aliased_columns(
                {"legs": "count(*)", "wins": "count_if(bet_result = 'won')"}
            )
        )
        .selectExpr("channel", "-ln(leg_price - 1) AS x", "legs", "wins")
    )
    return fit_logistic_lines(outcomes)
