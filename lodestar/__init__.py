"""lodestar: batch and streaming analytics over Q&A posts, user tables, person
records, vulnerability feeds and text files, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers and writers: text lines, CSV dump lines, JSON records,
  multi-line feed documents, JSON Lines sinks and a versioned keyed table store.
* ``functions`` - column expressions shared by the jobs.
* ``operators`` - reusable DataFrame operators: rankings, counts, profiles,
  graph iterations, sketches and text models.
* ``plans``     - the jobs themselves, one function per report, each taking a
  ``SparkSession`` and the folder that holds the input tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
