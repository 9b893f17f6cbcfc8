"""keyloom: keyed-table and text-stream analytics written as Spark DataFrame jobs.

The library loads raw deliveries (music catalog, weather readings, labor
statistics, messages) into keyed tables, cleans and re-keys them, and runs
grouped, ranked, time-series, search and streaming reports over them.
Every job is a plain function from DataFrames to a DataFrame; the ``run_*``
functions in :mod:`keyloom.plans` wire those functions to a folder of
deliveries and a :class:`keyloom.sources.store.TableStore`.
"""

__version__ = "0.1.0"
