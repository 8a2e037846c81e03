"""ledgerflow: a Spark-native lakehouse for payment transactions.

Raw JSON transaction messages are landed as Bronze Parquet, typed and
validated into Silver, labelled with spending categories (keyword or
embedding similarity) and loaded into a keyed star schema whose loads are
safe to replay.  Every stage is a plain ``DataFrame -> DataFrame`` function
so the same logic serves batch jobs and Structured Streaming micro-batches.

Sub-packages:

* ``sources``    -- reading the lake tables, the message topic and CSV exports
* ``functions``  -- column expressions: parsing rules, keys, text, vectors
* ``operators``  -- cleaning, classification, deduplication, star-schema builders
* ``plans``      -- whole jobs: warehouse builds, incremental loads, reports
* ``streaming``  -- Structured Streaming versions of the landing and load jobs
"""

__version__ = "0.1.0"
