"""Multiplicative rating factors that separate the effects of policy type, state and industry."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, expr, lit, posexplode

from coverbook.feeds import SEGMENT_COLUMNS
from coverbook.operators.joins import join_null_safe
from coverbook.plans.book import Book
from coverbook.plans.totals import income_and_losses, segment_totals
from coverbook.sources.scratch import stage

log = logging.getLogger(__name__)

FACTOR_COLUMNS = dict(
    zip(SEGMENT_COLUMNS, ("type_factor", "state_factor", "industry_factor"))
)

MAX_ITERATIONS = 500
# A factor level has converged when |fitted - actual losses| <= relative * actual + absolute.
RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE = 5e-4, 0.5
# Number of previous iterations used to extrapolate the next step.
DIRECTION_HISTORY_SIZE = 3

# Each segment row stores the log factors of its levels; null for a level with no losses.
LOG_FACTOR_COLUMNS = [f"log_{dimension}" for dimension in SEGMENT_COLUMNS]
FITTED_LOSSES_SQL = f"income * exp({' + '.join(LOG_FACTOR_COLUMNS)})"


def segment_relativities(book: Book) -> DataFrame:
    """Fit rating factors whose product is the fitted loss ratio of each segment with income."""
    totals = segment_totals(book, SEGMENT_COLUMNS).select(
        *SEGMENT_COLUMNS, *income_and_losses()
    )
    return balance_factors(totals.filter("income > 0").drop("loss_ratio"))


def balance_factors(segments: DataFrame) -> DataFrame:
    """Add rating factors such that fitted losses sum to the actual ``losses`` for every level.

    Solves Bailey's minimum-bias equations by iterative proportional fitting (IPF). Factors are
    stored on the segment rows, so any number of levels is supported. A level with no losses gets 0.
    """
    initial_columns = {
        **dict.fromkeys(LOG_FACTOR_COLUMNS, lit(0.0)),
        "trail": array().cast("array<array<double>>"),
    }
    df = stage(segments).withColumns(initial_columns)
    for iteration in range(1, MAX_ITERATIONS + 1):
        df = stage(
            _run_ipf_iteration(
                df.withColumn(
                    "trail", array_prepend("trail", array(*LOG_FACTOR_COLUMNS))
                )
            )
        )
        if _has_converged(df):
            log.info("factors balanced in %d sweeps", iteration)
            factor_exprs = (
                f"zeroifnull(exp({log_col})) AS {name}"
                for log_col, name in zip(LOG_FACTOR_COLUMNS, FACTOR_COLUMNS.values())
            )
            ratio_expr = f"{' * '.join(FACTOR_COLUMNS.values())} AS fitted_ratio"
            return df.selectExpr(*segments.columns, *factor_exprs, ratio_expr)
        df = _apply_newton_step(df, min(iteration, DIRECTION_HISTORY_SIZE + 1))
    raise ArithmeticError(f"the factors did not balance in {MAX_ITERATIONS} sweeps")


def _run_ipf_iteration(df: DataFrame) -> DataFrame:
    """Rescale each dimension's factors in turn so that fitted losses match actual losses."""
    for dimension, log_col in zip(SEGMENT_COLUMNS, LOG_FACTOR_COLUMNS):
        step = expr(
            f"ln(try_divide(double(sum(losses)), sum({FITTED_LOSSES_SQL}))) AS step"
        )
        joined_df = join_null_safe(
            df, df.groupBy(dimension).agg(step), [dimension], "left"
        )
        df = joined_df.withColumn(log_col, col(log_col) + col("step")).drop("step")
    return df


def _has_converged(df: DataFrame) -> bool:
    tolerance_sql = f"{RELATIVE_TOLERANCE} * sum(losses) + {ABSOLUTE_TOLERANCE}"
    by_level = df.select("*", posexplode(array(*SEGMENT_COLUMNS))).groupBy("pos", "col")
    tolerance_checks = by_level.agg(
        expr(f"abs(sum({FITTED_LOSSES_SQL}) - sum(losses)) > {tolerance_sql} AS missed")
    )
    return tolerance_checks.filter("missed").isEmpty()


def _apply_newton_step(df: DataFrame, num_directions: int) -> DataFrame:
    """Apply a damped Newton step on the Poisson deviance along recent update directions.

    On sparse data, where some factors tend to zero, plain IPF would need thousands of iterations.
    Only the small gradient and Hessian for these directions are collected to the driver.
    """
    directions = [
        [
            f"({log_col} - trail[{lag}][{i}])"
            for i, log_col in enumerate(LOG_FACTOR_COLUMNS)
        ]
        for lag in range(num_directions)
    ]
    log_ratio_deltas = [f"({' + '.join(direction)})" for direction in directions]
    weights = [
        f"(losses - {FITTED_LOSSES_SQL})",
        *(f"({FITTED_LOSSES_SQL} + 0.001) * {delta}" for delta in log_ratio_deltas),
    ]
    inner_products = df.selectExpr(
        *(
            f"sum({weight} * {delta})"
            for weight in weights
            for delta in log_ratio_deltas
        )
    ).first()
    gradient, *hessian = np.reshape(inner_products, (-1, num_directions))
    scale = np.sqrt(np.diag(hessian)) + 1e-100
    coefficients = (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale, 1e-10)[0]
        / scale
    )

    def combine_terms(terms):
        return sum(expr(term) * float(coef) for term, coef in zip(terms, coefficients))

    # Damp the step so that no fitted ratio changes by more than a factor of e^2.
    damping = 2 / max(
        df.agg(F.max(F.abs(combine_terms(log_ratio_deltas)))).first()[0], 2
    )
    updated_log_factors = {
        log_col: col(log_col) + damping * combine_terms(deltas)
        for log_col, deltas in zip(LOG_FACTOR_COLUMNS, zip(*directions))
    }
    history = array_prepend(
        F.slice("trail", 2, DIRECTION_HISTORY_SIZE - 1), array(*LOG_FACTOR_COLUMNS)
    )
    return df.withColumns({**updated_log_factors, "trail": history})
