"""Scale matched flows up to the totals reported by agents (matrix balancing).

Spark aggregates the reports and movements into totals per country and country pair. A model with one factor per
origin and one per destination is then fitted on the driver. Its size is bounded by the countries in the place
directory, not by data volume: all other country codes have no matched flows, so they are fitted as a single block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.text import DISCHARGE, LOAD
from draughtline.operators.joins import flag_present, filter_not_null, lookup
from draughtline.sources.schemas import TOTAL_TONNES
from draughtline.sources.scratch import materialize
from draughtline.trade.statistics import ROUTE

# Additive smoothing for every pair, so that a route with no matches can still receive tonnage.
_SEED_TONNES = 1.0

# Thresholds on a margin's relative error: the convergence tolerance and the precision limit of floating-point sums.
_TOLERANCE = 1e-11
_NOISE_FLOOR = 1e-14
_MAX_ITERATIONS = 2_000


def balance_flows(
    movements: DataFrame, outcomes: DataFrame, places: DataFrame
) -> DataFrame:
    """Return ``matched_tonnes`` and balanced ``tonnes`` for every origin with supply and destination with demand.

    Supply and demand are the quantities of the non-duplicate reports; total demand is scaled to equal total supply.
    """
    valid_movements = filter_not_null(movements, *ROUTE).where(F.col("tonnes") > 0)
    matched = materialize(
        valid_movements.groupBy(*ROUTE).agg(
            total_tonnes("tonnes").alias("matched_tonnes")
        ),
        "matched",
    )
    totals = materialize(_reported_totals(outcomes, places), "totals")

    flows = _fit_block_rates(totals, matched)
    for side, endpoint in ((LOAD, "origin"), (DISCHARGE, "destination")):
        country_totals = totals.where(F.col("side") == side).select(
            "block", "country", F.col("reported").cast("double")
        )
        endpoint_totals = country_totals.toDF(
            f"{endpoint}_block", endpoint, f"{endpoint}_tonnes"
        )
        flows = lookup(
            flows, endpoint_totals, [f"{endpoint}_block"], "inner", nulls_match=True
        )
    return flows.join(matched, list(ROUTE), "left").select(
        *ROUTE,
        F.coalesce("matched_tonnes", F.lit(0))
        .cast(TOTAL_TONNES)
        .alias("matched_tonnes"),
        (F.col("rate") * F.col("origin_tonnes") * F.col("destination_tonnes")).alias(
            "tonnes"
        ),
    )


def _reported_totals(outcomes: DataFrame, places: DataFrame) -> DataFrame:
    """Sum reported tonnes by side and country. ``block`` is the country if it is in the place directory, else null."""
    valid_reports = filter_not_null(outcomes, "side", "port_country").where(
        (F.col("quantity") > 0) & ~F.col("duplicate")
    )
    totals = valid_reports.groupBy("side", F.col("port_country").alias("country")).agg(
        F.sum("quantity").alias("reported")
    )
    flagged = flag_present(
        totals,
        places.withColumnRenamed("lo_country_code", "country"),
        ["country"],
        "listed",
    )
    return flagged.withColumn("block", F.when(F.col("listed"), F.col("country")))


def _fit_block_rates(totals: DataFrame, matched: DataFrame) -> DataFrame:
    """Fit a rate for each pair of blocks: the balanced tonnes divided by the product of supply and demand."""
    block_totals = (
        totals.groupBy("side", "block").agg(F.sum("reported").cast("double")).collect()
    )
    block_totals.sort(key=lambda row: (row.block is None, row.block or ""))
    supply = {block: tonnes for side, block, tonnes in block_totals if side == LOAD}
    demand = {
        block: tonnes for side, block, tonnes in block_totals if side == DISCHARGE
    }
    matched_tonnes = {
        (origin, destination): float(tonnes)
        for origin, destination, tonnes in matched.collect()
    }
    pairs = [(origin, destination) for origin in supply for destination in demand]

    rates = np.empty(0)
    if pairs:
        seed = np.array(
            [matched_tonnes.get(pair, 0.0) + _SEED_TONNES for pair in pairs]
        ).reshape(len(supply), len(demand))
        row_sums = np.array([*supply.values()])
        column_sums = np.array([*demand.values()])
        rates = fit_margins(
            seed, row_sums, column_sums * row_sums.sum() / column_sums.sum()
        ) / np.outer(row_sums, column_sums)
    columns = {
        "origin_block": pa.array([origin for origin, _ in pairs], pa.string()),
        "destination_block": pa.array(
            [destination for _, destination in pairs], pa.string()
        ),
        "rate": rates.ravel(),
    }
    return totals.sparkSession.createDataFrame(pa.table(columns))


def fit_margins(
    seed: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray
) -> np.ndarray:
    """Scale the rows and columns of a positive matrix to match the given sums.

    Iterative proportional fitting always converges, but is slow when the matrix is nearly block-diagonal. Each
    iteration is therefore followed by a Newton step, damped so that it never overshoots.
    """

    def rescale(matrix: np.ndarray, column_factors: np.ndarray) -> np.ndarray:
        scaled = matrix * column_factors
        return scaled * (row_sums / scaled.sum(axis=1))[:, None]

    # The factors are only determined up to a common scale, so hold the largest column's factor fixed.
    is_free = np.arange(len(column_sums)) != column_sums.argmax()
    fitted = seed
    for _ in range(_MAX_ITERATIONS):
        fitted = rescale(fitted, column_sums / fitted.sum(axis=0))
        residual = column_sums - fitted.sum(axis=0)
        error = np.abs(residual) / column_sums
        if error.max() <= _TOLERANCE:
            return fitted
        coupling = fitted.T @ (fitted / row_sums[:, None])
        np.fill_diagonal(coupling, 0)
        jacobian = np.diag(coupling.sum(axis=1) + _NOISE_FLOOR * column_sums) - coupling
        step = np.zeros(len(column_sums))
        step[is_free] = np.linalg.solve(
            jacobian[np.ix_(is_free, is_free)],
            np.where(error > _NOISE_FLOOR, residual, 0)[is_free],
        )
        fitted = rescale(fitted, np.exp(step / max(1, np.ptp(step))))
    raise ArithmeticError(f"the margins are still off by a share of {error.max():.1e}")
