"""panelforge: distributed feature engineering, modelling and evaluation for
daily stock panels (one row per instrument and trading day) on Spark.

Subpackages:

* ``sources``   -- readers and writers for panels, labelled tables and outputs.
* ``functions`` -- column expressions with the panel's numeric semantics
  (missing values, division by zero, lenient parsing).
* ``operators`` -- DataFrame -> DataFrame building blocks: normalisation,
  rolling features, labels, splits, preprocessing, sampling, models,
  metrics and portfolio analytics.
* ``plans``     -- end-to-end jobs over named tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming scoring of request logs.
"""

__version__ = "0.1.0"
