"""Per-product demand models and forecast accuracy metrics."""

from pyspark import cloudpickle

from tillworks.forecasting import solvers

# Pickle the solvers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(solvers)
