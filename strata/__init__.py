"""strata: bronze, silver and gold data pipelines as Spark DataFrame jobs.

The package is organised by what the code is for:

* ``functions`` - Column expressions (dates, ages, business days, JSON field access).
* ``operators`` - schema-generic ``DataFrame -> DataFrame`` building blocks
  (first-arrival de-duplication, dense ordering, ranks, upserts, shares,
  matrices, quality checks, sampling).
* ``sources`` - reading landed API pages and tables, and the sinks that
  replace, append and snapshot tables.
* ``plans`` - the four pipelines composed from the operators: the game
  catalogue, the shelter listings, the trip flow matrix and the care cohort.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
