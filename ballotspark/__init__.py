"""Ballot analytics on Spark.

Computes election results from nested ballot documents: per-state winners and
shares, age and gender breakdowns, winner-take-all elector totals with explicit
tie rules, bulletin and map tables, data-quality checks, feed ingestion (batch
and Structured Streaming) and repeatable synthetic ballots.

Every function takes and returns DataFrames built from Spark's own expressions,
so Catalyst prunes the nested columns, pushes the filters into the scan and
plans the shuffles.  Job entry points that read a table folder and write result
tables live in :mod:`ballotspark.jobs`.
"""

__version__ = "0.1.0"
