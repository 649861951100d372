"""ledgerwatch: transaction anomaly detection and price-bar analytics on Spark.

The library is a set of DataFrame-to-DataFrame transformations built from
Spark's own expressions, plus job functions that read a folder of Parquet
tables, run a whole job and return its result.

Packages:

* ``functions`` - column expressions: amount cleaning, strict number and time
  parsing, CSV/TSV field splitting, text formatting.
* ``sources`` - readers that turn raw file lines or delimited files into typed
  rows, and the CSV sink.
* ``operators`` - scoring, rules, reports, series windows, bar analytics and a
  skew-safe lookup join.
* ``plans`` - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
