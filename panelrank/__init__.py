"""Rank listed shares by date with Spark: ingest, features, boosted rankers, backtests, serving.

A *panel* is a DataFrame with one row per ``ticker`` and ``trade_date``. Panels scale with the number
of tickers, so the library treats one ticker's history, and any table with a few rows per date, as
bounded by the number of dates. It never assumes that one date's tickers fit in a single task.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
