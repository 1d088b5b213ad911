"""Registry of the eleven warehouse models and their dependencies."""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from inspect import signature
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    customers,
    demand,
    inventory,
    products,
    replenishment,
    retention,
    sales,
    segments,
    staging,
)
from tillworks.schemas import INPUT_TABLES
from tillworks.session import materialize
from tillworks.sources.tables import read_table

STAGING, INTERMEDIATE, MARTS = LAYERS = ("staging", "intermediate", "marts")


@dataclass(frozen=True)
class Model:
    """A model definition, named after its function. Builds are reconciled on the sum of ``control_column``."""

    function: Callable[..., DataFrame]
    layer: str
    inputs: tuple[str, ...]
    control_column: str = ""

    @property
    def name(self) -> str:
        return self.function.__name__

    @property
    def sources(self) -> list[str]:
        """Upstream tables and models, with unpublished steps resolved to their own sources."""
        unpublished = STEPS.keys() - MODELS.keys()
        return [
            source
            for name in self.inputs
            for source in (STEPS[name].sources if name in unpublished else [name])
        ]


# Listed in topological order: each model follows its dependencies.
MODELS = {
    model.name: model
    for model in (
        Model(staging.stg_orders, STAGING, ("raw_orders",), "revenue"),
        Model(staging.stg_products, STAGING, ("raw_products",), "list_price"),
        Model(
            customers.customer_metrics, INTERMEDIATE, ("stg_orders",), "total_revenue"
        ),
        Model(demand.demand_history, INTERMEDIATE, ("product_days",), "qty_sold"),
        Model(
            demand.product_seasonality,
            INTERMEDIATE,
            ("demand_history",),
            "seasonal_index",
        ),
        Model(sales.sales_daily, MARTS, ("stg_orders",), "total_revenue"),
        Model(segments.rfm, MARTS, ("customer_metrics",), "rfm_total"),
        Model(
            retention.customer_360,
            MARTS,
            ("rfm", "customer_metrics"),
            "crm_priority_score",
        ),
        Model(
            products.product_performance,
            MARTS,
            ("product_days", "stg_products"),
            "total_revenue",
        ),
        Model(
            inventory.inventory_health,
            MARTS,
            ("raw_inventory", "product_days", "stg_products"),
            "qty_available",
        ),
        Model(
            replenishment.demand_forecast,
            MARTS,
            (
                "raw_forecast_runs",
                "raw_forecast_results",
                "stg_products",
                "raw_inventory",
            ),
            "suggested_reorder_qty",
        ),
    )
}
# All models, plus shared intermediate steps that are never published.
STEPS = MODELS | {
    "product_days": Model(demand.product_days, INTERMEDIATE, ("stg_orders",))
}
# Cheaper to recompute per consumer than to materialize: staging transforms are narrow and demand history is sparse.
RECOMPUTED_MODELS = {
    "demand_history",
    *(name for name, model in MODELS.items() if model.layer == STAGING),
}


def select_models(
    select: Iterable[str] = (), exclude: Iterable[str] = ()
) -> list[Model]:
    """Return the models selected by name or layer, in dependency order. An empty ``select`` matches all models."""
    select, exclude = set(select), set(exclude)
    if unknown := (select | exclude) - {*MODELS, *LAYERS}:
        raise ValueError(
            f"Unknown models or layers {sorted(unknown)}; choose from {[*LAYERS, *MODELS]}."
        )
    return [
        model
        for model in MODELS.values()
        if (not select or select & {model.name, model.layer})
        and not exclude & {model.name, model.layer}
    ]


class Models:
    """Resolve tables and models by name via ``loader``, computing them from their inputs if it returns None.

    ``as_of`` and other options, such as ``min_sales_days``, are passed to every function that accepts them.
    Dependencies shared by the ``wanted`` models are materialized, unless they are in ``RECOMPUTED_MODELS``.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame | None],
        as_of: date,
        wanted: Iterable[str] = (),
        **options: Any,
    ):
        self._stored = loader
        self._options = {"as_of": as_of, **options}
        self._frames: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in (*INPUT_TABLES, *STEPS)}
        # Always materialize customer_metrics, since RFM scoring alone scans it several times.
        self._materialized = {"customer_metrics", *_shared_steps(wanted)}

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        source_dir: str,
        as_of: date,
        wanted: Iterable[str] = (),
    ) -> "Models":
        """Create a resolver that computes models from a source directory, without using published tables."""

        def load_source(name: str) -> DataFrame | None:
            return (
                None
                if name in STEPS
                else read_table(spark, source_dir, INPUT_TABLES[name])
            )

        return cls(load_source, as_of, wanted)

    def __call__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._frames:
                stored_df = self._stored(name)
                self._frames[name] = (
                    self._compute(STEPS[name]) if stored_df is None else stored_df
                )
        return self._frames[name]

    def apply(
        self,
        function: Callable[..., DataFrame],
        inputs: Iterable[str],
        **overrides: Any,
    ) -> DataFrame:
        """Call ``function`` with the named tables and models, passing only the options it accepts."""
        options = self._options | overrides
        kwargs = {
            name: value
            for name, value in options.items()
            if name in signature(function).parameters
        }
        return function(*map(self, inputs), **kwargs)

    def _compute(self, model: Model) -> DataFrame:
        df = self.apply(model.function, model.inputs)
        return materialize(df) if model.name in self._materialized else df


def _shared_steps(wanted: Iterable[str]) -> set[str]:
    """Return the steps with multiple consumers when computing ``wanted``, excluding ``RECOMPUTED_MODELS``."""
    ref_counts, pending = Counter(), list(set(wanted))
    while pending:
        ref_counts[name := pending.pop()] += 1
        if name in STEPS and (ref_counts[name] == 1 or name in RECOMPUTED_MODELS):
            pending += STEPS[name].inputs
    return {
        name
        for name, count in ref_counts.items()
        if count > 1 and name in STEPS and name not in RECOMPUTED_MODELS
    }
