"""stratum: warehouse and product-analytics jobs written as Spark DataFrame plans.

Families of work, one module each under ``stratum.operators``:

* ``streaks``        gaps-and-islands runs over entity time series
* ``growth``         daily growth-accounting snapshots and retention curves
* ``metric_arrays``  reduced fact tables holding one array slot per day
* ``funnels``        page-to-page funnels and conversion rates
* ``dashboards``     multi-level device dashboards (rollup, cube, grouping sets)
* ``graph``          property graphs stored as vertex and edge tables
* ``addresses``      address normalisation, exact and fuzzy matching
* ``profiling``      key and column profiles, frequent values
* ``clickstream``    referrer-to-page click summaries
* ``intervals``      load on board for weighted, overlapping intervals
* ``quality``        key and closed-set checks

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own expressions.  ``stratum.sources`` reads raw inputs, ``stratum.sinks``
writes tables, ``stratum.streaming`` holds the Structured Streaming jobs and
``stratum.plans`` wires operators to stored tables as runnable jobs.
"""

__version__ = "0.1.0"
