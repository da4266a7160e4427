"""flowlex: traffic accounting and lexicon text analytics as Spark DataFrame jobs.

Two subjects share one package:

* network-traffic traces (one application data unit per line) are parsed into
  typed records, validated, and aggregated into per-host counts and byte totals,
  ranked, screened against watch lists and audited;
* comment archives and wiki text are tokenized, counted and scored month by
  month against a lexicon of exact and prefix terms supplied by the caller.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst prunes columns, pushes filters to the scan and
combines aggregates map-side.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
