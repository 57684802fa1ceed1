"""cinesift: DataFrame operators and Spark jobs that turn messy movie data into clean tables.

The package is organised by the kind of work a module does:

* ``functions``  -- ``Column -> Column`` expressions: JSON value helpers and the
  free-text parsers for money, dates and durations.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks: irregular records,
  cleaning filters, profiling, reshaping and source reconciliation.
* ``sources``    -- readers for the raw inputs and the writers that store tables.
* ``streaming``  -- restartable Structured Streaming loads of the ratings log.
* ``plans``      -- the movie jobs composed from the operators, one function per
  job, each taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
