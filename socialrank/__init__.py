"""socialrank: crawl, rank and search a social graph with Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - readers and writers: parquet tables, text graph files, JSON posts, topic folders.
* ``functions`` - column expressions shared by the operators (id parsing, tokenizing, JSON checks).
* ``operators`` - the crawl, monitoring, graph, mention and search operators.
* ``plans``     - complete jobs that read a folder of tables and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the fetch, parse, ingest and monitor jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
