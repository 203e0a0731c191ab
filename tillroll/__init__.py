"""tillroll: retail sales analytics on Spark.

The package turns a raw shop sales export into a checked star schema and
basket reports.  Every operator is a plain function from DataFrames to
DataFrames built from Spark's own expressions, so the same code runs on a
laptop and on a cluster:

* ``sources``   - reading the raw export and the warehouse tables, writing
  tables, reports and profiles, JDBC.
* ``functions`` - column expressions: text clean-up, number, date and flag
  parsing, fiscal calendar.
* ``operators`` - cleaning steps, surrogate keys, dimension building, key
  checks, baskets, pair counting, reports, profiles, mining.
* ``plans``     - end-to-end jobs that chain the operators, and the SQL
  table functions.
* ``streaming`` - Structured Streaming versions of deduplication, revenue
  and incremental loading.
"""

__version__ = "0.1.0"
