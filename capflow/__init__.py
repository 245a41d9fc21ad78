"""Capital-flow profitability analytics on Spark.

The package answers one question about exchange-traded securities: of the money that
entered on each date, what share is in profit?  Two studies share the same building
blocks:

* ETF subscriptions: each split-adjusted rise in a fund's outstanding shares is a batch
  bought at that day's unit NAV, valued 60 NAV days later and at a common as-of date,
  with cash dividends, and rolled up to the tracked index by amount.
* Margin financing: the smallest set of securities covering a share of the first day's
  margin purchases is fixed as a sample, and every later purchase of the sample is
  marked to market on every following trading day.

Sub-packages:

* ``sources``   reading landed feeds, publishing result groups, CSV export
* ``functions`` column-level cleaning and parsing expressions
* ``operators`` reusable DataFrame operators (dedup, quality rules, prefix sums)
* ``plans``     the two studies, ingestion jobs, the universe refresh and reports
* ``streaming`` incremental intake of overview responses with Structured Streaming
* ``jobs``      one function per named job, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
