"""Design matrix for the demand model: a piecewise linear trend, three seasonalities and holiday effects."""

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from tillworks.forecasting.solvers import DesignMatrix
from tillworks.functions.calendar import holidays, get_holiday_years

MULTIPLICATIVE, ADDITIVE = MODES = ("multiplicative", "additive")
DAYS_PER_YEAR = 365.25

# Standard deviations of the priors that regularize each effect, relative to the product's mean demand.
LEVEL_SD = 100.0
SLOPE_SD = 0.3
BEND_SD = 0.3
HOLIDAY_SD = 0.3
# Per seasonality: (period in days, Fourier order, prior standard deviation of the first harmonic).
SEASONALITIES = {
    "weekly": (7, 3, 0.2),
    "monthly": (30.5, 5, 0.05),
    "yearly": (DAYS_PER_YEAR, 10, 0.2),
}
COMPONENTS = ("trend", *SEASONALITIES, "holiday")

# Changepoints are evenly spaced and exclude the end of the window, so a few days can't dominate the forecast.
N_CHANGEPOINTS = 10
CHANGEPOINT_RANGE = 0.9
# Growth is damped over about this many days of the horizon instead of compounding indefinitely.
TREND_DAMPING_DAYS = 120


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for a forecast run. If ``products`` is empty, all products with enough history are forecast."""

    horizon_days: int = 90
    train_window_days: int = 730
    min_history_days: int = 60
    interval_width: float = 0.8
    mode: str = MULTIPLICATIVE
    products: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"Unknown mode {self.mode!r}; choose from {MODES}.")
        if min(self.horizon_days, self.train_window_days, self.min_history_days) < 1:
            raise ValueError(
                "The horizon, the training window and the minimum history must be positive."
            )
        if not 0 < self.interval_width < 1:
            raise ValueError("The interval width must lie between 0 and 1.")


class _Regressor(NamedTuple):
    component: str
    prior_sd: float
    values: np.ndarray
    bends_on: int = -1


def build_design(as_of: date, settings: ForecastSettings) -> DesignMatrix:
    """Build the design matrix for every day of the training window and the horizon."""
    offsets = np.arange(-settings.train_window_days, settings.horizon_days + 1)
    dates = np.datetime64(as_of, "D") + offsets
    component, prior_sd, values, changepoints = zip(
        *_trend_regressors(offsets),
        *_seasonal_regressors(dates),
        *_holiday_regressors(dates),
    )
    return DesignMatrix(
        days=dates,
        train_days=settings.train_window_days + 1,
        matrix=np.column_stack(values),
        component=np.array(component),
        prior_sd=np.array(prior_sd),
        bends_on=np.array(changepoints),
        multiplicative=settings.mode == MULTIPLICATIVE,
        interval_z=NormalDist().inv_cdf((1 + settings.interval_width) / 2),
    )


def _trend_regressors(offsets: np.ndarray) -> list[_Regressor]:
    damped_days = -TREND_DAMPING_DAYS * np.expm1(
        -np.maximum(offsets, 0) / TREND_DAMPING_DAYS
    )
    years = (np.minimum(offsets, 0) + damped_days) / DAYS_PER_YEAR
    changepoints = np.unique(
        np.linspace(0, -offsets[0] * CHANGEPOINT_RANGE, N_CHANGEPOINTS + 1, dtype=int)
    )[1:]
    return [
        _Regressor("trend", LEVEL_SD, np.ones_like(years)),
        _Regressor("trend", SLOPE_SD, years),
        *(
            _Regressor("trend", BEND_SD, np.maximum(years - years[day], 0), day)
            for day in changepoints
        ),
    ]


def _seasonal_regressors(dates: np.ndarray) -> list[_Regressor]:
    return [
        _Regressor(
            name,
            prior_sd / harmonic,
            basis_fn(2 * np.pi * harmonic * dates.astype(int) / period),
        )
        for name, (period, fourier_order, prior_sd) in SEASONALITIES.items()
        for harmonic in range(1, fourier_order + 1)
        for basis_fn in (np.sin, np.cos)
    ]


def _holiday_regressors(dates: np.ndarray) -> list[_Regressor]:
    windows: dict[str, list[date]] = {}
    for holiday in holidays(get_holiday_years(dates[0].item(), dates[-1].item())):
        windows.setdefault(holiday.name, []).extend(holiday.window)
    return [
        _Regressor(
            "holiday", HOLIDAY_SD, np.isin(dates, np.array(window, dtype=dates.dtype))
        )
        for window in windows.values()
    ]
