"""spindle: batch and streaming analytics jobs written as Spark DataFrame plans.

The library covers course engagement ranking, item-to-item similarity,
keyword counts, co-appearance graph degrees, server-log summaries, delimited
record parsing and roll-ups, and repeatable train/test splits of ratings.

Layout:

* ``spindle.sources``   - table readers with fixed schemas, raw text/CSV
  readers, writers, and resumable ingest jobs.
* ``spindle.functions`` - column expressions (text cleaning, Java-style
  splitting, record fields, completion tiers).
* ``spindle.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``spindle.plans``     - end-to-end jobs taking ``(spark, base_dir)``.
* ``spindle.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
