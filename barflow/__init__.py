"""barflow: market-bar features, direction models and trading signals on Spark.

The library works on long tables keyed by ``(symbol, datetime)`` for any number
of symbols.  ``sources`` reads and writes the landed tables, ``functions`` holds
column expressions, ``operators`` the DataFrame transformations, ``plans`` the
composed jobs (one function per job, taking a session and a data folder) and
``streaming`` the Structured Streaming versions of the ingest and live jobs.
"""

from barflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
