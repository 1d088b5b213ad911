"""The small numeric fits that run inside tasks, on Arrow batches with one row per product.

Products share one calendar, so a whole batch is fitted by a few matrix products. This module travels
to the executors with the job and must import nothing but numpy and Arrow.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

PRODUCTS_PER_FIT = 128
MAX_NEWTON_STEPS = 25
# How far one step may move any day's log demand, and the move below which the next would hardly matter.
LONGEST_STEP, SETTLED_STEP = 1.5, 0.1
# The priors weigh in by the noise, so some is assumed even in a perfectly regular series.
MIN_NOISE = 1e-4
# A prior precision that pins a weight to zero.
DISABLED_REGRESSOR_PENALTY = 1e12
# The share by which the level of demand grows less certain with each day ahead.
LEVEL_DRIFT_PER_DAY = 0.001
# A day that sold over ten times as much as the product's third-best day is a one-off, and is fitted as that day.
ONE_OFF_RANK, ONE_OFF_FACTOR = 3, 10
MAX_PREDICTION = 9_999_999_999.99
# What can go wrong with a product's fit. After the first two it has no forecast.
SINGULAR = "singular_fit"
NOT_FINITE = "fit_not_finite"
UNSETTLED = "fit_not_settled"
CLIPPED = "prediction_clipped"

MAX_SCALING_ITERATIONS = 100_000
# Factors have settled when each month's total is met within this share or this many units.
SETTLED_SHARE, SETTLED_UNITS = 2e-4, 0.01


@dataclass(frozen=True)
class DesignMatrix:
    """The regressors of the demand model, with one row per day: first the training days, then the horizon.

    ``component``, ``prior_sd`` and ``bends_on`` describe the columns of ``matrix``. The last is the
    number of the day on which a column bends the trend, or -1.
    """

    days: np.ndarray
    train_days: int
    matrix: np.ndarray
    component: np.ndarray
    prior_sd: np.ndarray
    bends_on: np.ndarray
    multiplicative: bool
    interval_z: float

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The products of each two regressors on the training days, and where each pair's column is."""
        left, right = np.triu_indices(self.matrix.shape[1])
        column = np.zeros((self.matrix.shape[1],) * 2, dtype=int)
        column[left, right] = column[right, left] = np.arange(len(left))
        return (
            self.matrix[: self.train_days, left]
            * self.matrix[: self.train_days, right],
            column,
        )


def forecast_batches(
    batches: Iterator[pa.RecordBatch],
    design: DesignMatrix,
    columns: Sequence[str],
    from_day: int,
) -> Iterator[pa.RecordBatch]:
    """Fit each product and emit its days from ``from_day`` on, with any ``trouble`` that its fit had.

    A product whose fit breaks down emits one row without a day, and stops no other.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PRODUCTS_PER_FIT):
            products = batch.slice(start, PRODUCTS_PER_FIT)
            first_day = products["first_day"].to_numpy()
            sales = products["sales"]
            with np.errstate(all="ignore"):
                fitted, trouble = _predict(
                    design,
                    _to_dense_matrix(sales, "qty", len(design.days)),
                    first_day,
                    columns,
                )
            failed, day = np.isin(trouble, [SINGULAR, NOT_FINITE]), np.arange(
                len(design.days)
            )
            wanted = np.where(
                failed[:, None],
                day == 0,
                day >= np.maximum(first_day, from_day)[:, None],
            )
            product, day = np.nonzero(wanted)
            # Quantities sold are looked up, not computed, so that they stay exact decimals.
            entry = _to_dense_matrix(
                sales, np.arange(len(sales.flatten())) + 1, len(design.days)
            )[wanted].astype(int)
            yield pa.record_batch(
                {
                    "product_code": products["product_code"].take(product),
                    "ds": pa.array(design.days[day], mask=failed[product]),
                    **{
                        name: pa.array(fitted[name][wanted], mask=failed[product])
                        for name in columns
                    },
                    "actual_qty": products["quantities"]
                    .flatten()
                    .take(pa.array(entry - 1, mask=entry == 0)),
                    "trouble": pa.array(trouble, pa.string(), mask=trouble == "").take(
                        product
                    ),
                }
            )


def scale_factors(cells: pa.Array) -> pa.Array:
    """Each product's 12 month and 7 weekday factors, by iterative proportional fitting of its sales."""
    days, sold = (
        _to_dense_matrix(cells, name, 12 * 7).reshape(-1, 12, 7)
        for name in ("day_count", "qty")
    )
    by_month = sold.sum(axis=2)
    by_weekday = sold.sum(axis=1)
    month = np.zeros_like(by_month)
    weekday = np.ones_like(by_weekday)
    unsettled = np.flatnonzero(by_month.sum(axis=1) > 0)
    for _ in range(MAX_SCALING_ITERATIONS):
        if not unsettled.size:
            break
        month[unsettled] = _safe_divide(
            by_month[unsettled],
            np.einsum("pmw,pw->pm", days[unsettled], weekday[unsettled]),
        )
        weekday[unsettled] = _safe_divide(
            by_weekday[unsettled],
            np.einsum("pmw,pm->pw", days[unsettled], month[unsettled]),
        )
        missed = (
            month[unsettled]
            * np.einsum("pmw,pw->pm", days[unsettled], weekday[unsettled])
            - by_month[unsettled]
        )
        allowed = np.maximum(SETTLED_SHARE * by_month[unsettled], SETTLED_UNITS)
        unsettled = unsettled[(np.abs(missed) > allowed).any(axis=1)]
    level = weekday.mean(axis=1, keepdims=True)
    factors = np.hstack([month * level, weekday / level])
    return pa.FixedSizeListArray.from_arrays(factors.ravel(), 12 + 7).cast(
        pa.list_(pa.float64())
    )


def _predict(
    design: DesignMatrix,
    sold: np.ndarray,
    first_day: np.ndarray,
    columns: Sequence[str],
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """A matrix of products by days for each output column, and each product's trouble.

    Fits are relative to each product's mean.
    """
    day = np.arange(len(design.days))
    observed = day[: design.train_days] >= first_day[:, None]
    good_day = np.partition(sold, -ONE_OFF_RANK, axis=1)[:, [-ONE_OFF_RANK]]
    sold = np.where((good_day > 0) & (sold > ONE_OFF_FACTOR * good_day), good_day, sold)
    level = sold.sum(axis=1, keepdims=True) / observed.sum(axis=1, keepdims=True)
    relative = np.where(level > 0, sold[:, : design.train_days] / level, 1)
    weights, noise, trouble = _fit(design, relative, observed, first_day)

    mean = np.maximum(_inverse_link(design, weights @ design.matrix.T), 0)
    drift = mean * LEVEL_DRIFT_PER_DAY * np.maximum(day - design.train_days + 1, 0)
    margin = design.interval_z * np.sqrt(
        noise * (mean if design.multiplicative else 1) + drift**2
    )
    bounds = {
        "yhat": mean,
        "yhat_lower": np.maximum(mean - margin, 0),
        "yhat_upper": mean + margin,
    }
    # The last bits depend on which products share a batch; dropping them makes reruns agree.
    fitted = {
        name: np.minimum(np.round(level * values, 6), MAX_PREDICTION)
        for name, values in bounds.items()
    }
    highest = (level * bounds["yhat_upper"]).max(axis=1)
    worse = [trouble == SINGULAR, ~np.isfinite(highest), highest > MAX_PREDICTION]

    for name in set(columns).intersection(design.component):
        effect = (
            weights[:, design.component == name]
            @ design.matrix[:, design.component == name].T
        )
        if name == "trend":
            fitted[name] = level * _inverse_link(design, effect)
        else:
            fitted[name] = np.exp(effect) if design.multiplicative else level * effect
    fitted["slope_change"] = weights @ (design.bends_on[:, None] == day)
    return fitted, np.select(worse, [SINGULAR, NOT_FINITE, CLIPPED], trouble)


def _fit(
    design: DesignMatrix,
    relative: np.ndarray,
    observed: np.ndarray,
    first_day: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge regression by Newton's method: quasi-Poisson with a log link, or least squares if additive."""
    matrix = design.matrix[: design.train_days]
    pairs, pair_column = design.pairs
    diagonal = np.arange(matrix.shape[1])
    # The trend can't bend before the product was on sale.
    too_early = (design.bends_on >= 0) & (design.bends_on <= first_day[:, None])
    precision = np.where(too_early, DISABLED_REGRESSOR_PENALTY, design.prior_sd**-2.0)

    def misfit(
        products: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = observed[products]
        mean = np.where(seen, _inverse_link(design, weights[products] @ matrix.T), 0)
        residual = np.where(seen, relative[products] - mean, 0)
        return (
            mean,
            residual,
            np.maximum((residual**2).sum(axis=1) / seen.sum(axis=1), MIN_NOISE)[
                :, None
            ],
        )

    weights = np.zeros(precision.shape)
    moving = np.arange(len(relative))
    trouble = np.full(len(relative), "", object)
    for _ in range(MAX_NEWTON_STEPS):
        mean, residual, noise = misfit(moving)
        shrinkage = noise * precision[moving]
        curvature = (
            (mean if design.multiplicative else observed[moving]) @ pairs
        ).take(pair_column, axis=1)
        curvature[:, diagonal, diagonal] += shrinkage
        step, singular = _solve(
            curvature, residual @ matrix - shrinkage * weights[moving]
        )
        trouble[moving[singular]] = SINGULAR
        reach = np.abs(observed[moving] * (step @ matrix.T)).max(axis=1)
        weights[moving] += step / np.maximum(reach / LONGEST_STEP, 1)[:, None]
        moving = moving[reach > SETTLED_STEP]
        if not moving.size:
            break
    trouble[moving] = UNSETTLED
    return np.where(too_early, 0, weights), misfit(slice(None))[2], trouble


def _solve(matrices: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The solution of each system, and whether it is singular; then its solution is zero."""
    try:
        return np.linalg.solve(matrices, targets[:, :, None])[:, :, 0], np.zeros(
            len(targets), bool
        )
    except np.linalg.LinAlgError:
        if len(targets) == 1:
            return np.zeros_like(targets), np.ones(1, bool)
        alone = (
            _solve(matrix[None], target[None])
            for matrix, target in zip(matrices, targets)
        )
        return tuple(map(np.concatenate, zip(*alone)))


def _inverse_link(design: DesignMatrix, linear: np.ndarray) -> np.ndarray:
    return np.exp(linear) if design.multiplicative else 1 + linear


def _to_dense_matrix(
    lists: pa.Array, field: str | np.ndarray, width: int
) -> np.ndarray:
    """One matrix row per list of structs, with each struct's ``field`` or given value in its column ``at``."""
    entries = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    dense = np.zeros((len(lists), width))
    values = (
        entries.field(field).to_numpy(zero_copy_only=False)
        if isinstance(field, str)
        else field
    )
    dense[rows, entries.field("at").to_numpy()] = values
    return dense


def _safe_divide(total: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    return np.divide(total, exposure, out=np.zeros_like(total), where=exposure > 0)
