"""quarry: table analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers, writers, catalog tables, views and caching.
* ``functions`` - column expressions: strict text parsing, array maths, labels, user functions.
* ``operators`` - DataFrame-to-DataFrame operators: aggregates, joins, ranking, lake-table maintenance.
* ``plans``     - the data jobs over the flight, fire-call, candy, blog, temperature, loan and image tables.
* ``streaming`` - incremental ingestion and running aggregates with Structured Streaming.

Every function takes a caller-owned ``SparkSession`` or ``DataFrame``; nothing here starts a session.
"""

__version__ = "0.1.0"
