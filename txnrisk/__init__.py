"""txnrisk: fraud analytics on card transactions, built on Spark DataFrames.

Subpackages:

* ``sources``   -- declared schemas, readers for the raw exports, Parquet sinks.
* ``functions`` -- column expressions: strict time parsing, time-of-day features,
  Wilson intervals, exact money sums, a fixed rule scorer.
* ``operators`` -- DataFrame-to-DataFrame building blocks: profiling, category
  codes, SMOTE oversampling, curves and areas, model search.
* ``plans``     -- complete jobs over a folder of transaction tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over landing folders of files.
"""

__version__ = "0.2.0"
