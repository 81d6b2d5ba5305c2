"""ballast: benchmark, risk and portfolio analytics as Spark DataFrame jobs.

The package is organised by what the code does:

- ``sources``    typed reads of the warehouse tables and the JSON feed sink
- ``functions``  small Column helpers (NaN handling, compounding, formatting)
- ``operators``  DataFrame-to-DataFrame analytics, grouped by domain
- ``plans``      the scheduled runs (daily, weekly, monthly, benchmark library,
                 portfolio review) that chain operators and write their outputs
- ``streaming``  Structured Streaming monitors with restartable state
- ``jobs``       one function per published query, taking ``(spark, warehouse_dir)``
"""

__version__ = "0.1.0"
