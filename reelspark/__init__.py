"""reelspark: ratings analytics, likes-graph preselection and tabular
classification on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by
concern:

* ``sources``   declared schemas, readers and the snapshot/append/upsert store
* ``functions`` column expressions: validation, JSON parsing, record digests
* ``operators``  genre analytics, user profiles, the likes graph, preselection,
  graph edits, feed handling, classifier training and evaluation
* ``streaming`` Structured Streaming jobs over the rating queue, rating posts
  and scoring requests
* ``plans``     ready-made jobs taking ``(spark, table_dir)`` that read the raw
  tables and return one result DataFrame each
"""

__version__ = "0.1.0"
