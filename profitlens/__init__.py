"""Supply-chain profit analytics on Apache Spark.

The package totals the profit of parts selected by a word in their name, by the
supplier's nation and the order year, and adds the reports, audits, streaming
jobs and sinks a data team needs around that measure. Every function builds a
lazy DataFrame plan; Spark's optimizer and adaptive execution do the rest.

Layout:

* ``sources``   - reading the six source tables from a catalog or Parquet folders,
                  schema checks and row counts.
* ``functions`` - column expressions: name matching, revenue, cost, profit, years.
* ``operators`` - DataFrame -> DataFrame steps: the supply dimension, the fact
                  joins, aggregations, analytics, audits and sampling.
* ``plans``     - ready-made reports over a source location, the whole job and
                  the report sink.
* ``streaming`` - Structured Streaming versions of the report and line sink.
"""

DEFAULT_WORD = "green"

__all__ = ["DEFAULT_WORD"]
