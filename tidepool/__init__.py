"""tidepool: live-commerce, web-traffic and sensor analytics on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   readers for tables, files, JDBC and message topics
* ``functions`` column expressions (JSON leaves, prices, text, calendars)
* ``operators`` reusable relational, window, join and stateful operators
* ``plans``     the domain jobs built from them (feeds, sales, traffic, sensors)
* ``streaming`` restart-safe sinks and the streaming forms of the jobs
* ``apps``      ready-to-run jobs that take ``(spark, data_dir)``
"""

__version__ = "0.1.0"
