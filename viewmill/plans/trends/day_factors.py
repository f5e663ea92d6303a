"""Estimation of each calendar day's multiplicative effect on plays.

Daily gains are modelled as a per-media level times a per-date factor, fitted to match the
observed totals per media and per date. The levels have a closed form given the factors, so only
the factors are iterated, using Newton's method. Media observed on the same days are aggregated,
so each pass scans the distinct sets of days, which are far fewer than the media. The days-by-days
matrix is never built: each step is solved by conjugate gradients with sparse matrix-vector products.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.operators.readings import DAY, get_daily_gains
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.scratch import materialise

_TOLERANCE = 1e-4
_DAMPING = 1e-11
_MAX_ITERATIONS = 60
_RESIDUAL_TOLERANCE = 1e-8


def _multiply_share_matrix(
    media: DataFrame, days: np.ndarray, factors: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the share matrix by ``vectors``, which has one row per day with a positive factor.

    The matrix is the sum of plays * s * s' over all media, where s holds the factors of a media's
    days, normalised to sum to 1. A vector of ones therefore gives the expected plays per day.
    """
    active_mask = factors > 0
    padded_vectors = np.zeros((vectors.shape[1], len(days)))
    padded_vectors[:, active_mask] = vectors.T

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros_like(padded_vectors)
        for batch in batches:
            observed_days = batch.column("days")
            row_idx = np.repeat(
                np.arange(len(batch)), observed_days.value_lengths().to_numpy()
            )
            day_idx = np.searchsorted(days, observed_days.flatten().to_numpy())
            shares = factors[day_idx] / np.bincount(row_idx, factors[day_idx])[row_idx]
            plays = shares * batch.column("plays").to_numpy()[row_idx]
            for product, vector in zip(products, padded_vectors):
                product += np.bincount(
                    day_idx,
                    plays * np.bincount(row_idx, shares * vector[day_idx])[row_idx],
                    len(days),
                )
        nonzero_idx = np.flatnonzero(products)
        yield pa.record_batch(
            {"entry": nonzero_idx, "amount": products.flat[nonzero_idx]}
        )

    partial_products_df = media.mapInArrow(
        multiply_partition, "entry bigint, amount double"
    )
    totals = (
        partial_products_df.groupBy("entry")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    products = np.zeros_like(padded_vectors)
    products.flat[totals["entry"].to_numpy()] = totals["amount"].to_numpy()
    return products.T[active_mask]


def _newton_step(
    share_matmul: Callable[[np.ndarray], np.ndarray],
    block_basis: np.ndarray,
    observed: np.ndarray,
) -> np.ndarray | None:
    """Return the Newton update to the log factors, or None if the expected and observed totals already match.

    ``block_basis`` has one indicator column per block of consecutive days. The step is solved
    exactly in the subspace that is constant within each block, and deflated conjugate gradients
    solve for the remainder (Saad, Yeung, Erhel and Guyomarc'h, 2000), at one data pass per iteration.
    """
    block_products = share_matmul(block_basis)
    expected = block_products.sum(axis=1)
    # If the data let a log factor decrease without bound, only this check stops the iteration.
    if np.allclose(expected, observed, rtol=1e-10, atol=0):
        return None
    # The model is invariant to scaling all factors equally, so the system is singular without damping.
    diagonal = (1 + _DAMPING) * expected
    hessian_basis = diagonal[:, None] * block_basis - block_products
    scale = np.sqrt(expected @ block_basis)
    coarse_matrix = block_basis.T @ hessian_basis / np.outer(scale, scale)

    def solve_coarse(rhs: np.ndarray) -> np.ndarray:
        return np.linalg.solve(coarse_matrix, rhs / scale) / scale

    gradient = observed - expected
    weights = solve_coarse(gradient @ block_basis)
    step = block_basis @ weights
    residual = gradient - hessian_basis @ weights
    direction, prev_rho = np.zeros(len(step)), np.inf
    for _ in range(2 * (len(step) - block_basis.shape[1])):
        preconditioned = residual / expected
        rho = residual @ preconditioned
        if rho <= _RESIDUAL_TOLERANCE**2 * (gradient**2 / expected).sum():
            break
        direction = (
            rho / prev_rho * direction
            + preconditioned
            - block_basis @ solve_coarse(preconditioned @ hessian_basis)
        )
        hessian_direction = (
            diagonal * direction - share_matmul(direction[:, None])[:, 0]
        )
        step_size = rho / (direction @ hessian_direction)
        step = step + step_size * direction
        residual = residual - step_size * hessian_direction
        prev_rho = rho
    return step


def _fit_factors(
    media: DataFrame,
    days: np.ndarray,
    observed: np.ndarray,
    initial_factors: np.ndarray,
    max_blocks: int,
) -> np.ndarray:
    """Fit the day factors, normalised to a mean of 1. A day with no gains starts at 0 and is never updated."""
    factors = initial_factors.copy()
    active_mask = observed > 0
    if not active_mask.any():
        return factors
    num_active = active_mask.sum()
    block_basis = np.eye(min(max_blocks, num_active))[
        np.arange(num_active) * min(max_blocks, num_active) // num_active
    ]
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(
            partial(_multiply_share_matrix, media, days, factors),
            block_basis,
            observed[active_mask],
        )
        if step is None:
            break
        step_norm = np.abs(step).max()
        factors[active_mask] *= np.exp(step / max(step_norm, 1))
        if step_norm < _TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"the day factors did not converge in {_MAX_ITERATIONS} steps"
        )
    return factors / factors.mean()


def fit_day_factors(fact: DataFrame, max_blocks: int = 64) -> DataFrame:
    """Return the video count, total new plays and fitted ``factor`` for each date with daily gains.

    Each pass collects at most ``max_blocks`` values per day to the driver. Raising it reduces the
    number of passes without changing the result.
    """
    series = F.collect_list(F.struct(F.unix_date(DAY).alias(DAY), "gain"))
    media = materialise(
        get_daily_gains(fact)
        .groupBy("media_id")
        .agg(series.alias("series"), F.sum("gain").alias("plays"))
    )
    daily_totals = (
        media.select(F.inline("series"))
        .groupBy(DAY)
        .agg(F.count("*").alias("videos"), F.sum("gain").alias("new_plays"))
        .toArrow()
        .sort_by(DAY)
    )
    days, video_counts, observed = (
        daily_totals[name].to_numpy() for name in (DAY, "videos", "new_plays")
    )
    day_sets_df = materialise(
        media.filter(F.col("plays") > 0)
        .groupBy(F.sort_array(F.col("series")[DAY]).alias("days"))
        .agg(F.sum("plays").alias("plays"))
    )
    fitted = daily_totals.append_column(
        "factor",
        pa.array(
            _fit_factors(
                day_sets_df, days, observed, observed / video_counts, max_blocks
            )
        ),
    )
    return fact.sparkSession.createDataFrame(fitted).select(
        F.date_from_unix_date(DAY).cast("string").alias(DATE_COLUMN),
        "videos",
        "new_plays",
        "factor",
    )
