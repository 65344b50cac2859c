"""prosopo: Spark jobs that turn hand-edited historical person records into clean,
linked, searchable publication tables.

Subpackages:

* ``functions``  column expressions (cleaning, fuzzy dates, identifiers, points)
* ``operators``  reusable DataFrame-in, DataFrame-out operators
* ``sources``    readers for the raw tables and fetched JSON documents, and sinks
* ``plans``      the jobs, one function ``(spark, data_dir) -> DataFrame`` each
* ``streaming``  incremental jobs built on Structured Streaming
"""

__version__ = "0.1.0"
