"""Spark-native fraud risk scoring with discrete Bayesian networks.

The library profiles, cleans, encodes, reduces and bins a labelled application
feed; fits conditional probability tables (CPTs) and network structures from
distributed counts; scores rows with broadcast lookups; and evaluates models.
Every step is a DataFrame job: rows stay on the executors and only statistics
whose size depends on the columns and states reach the Spark driver.

Sub-packages:

* ``sources``   -- table readers with declared schemas, CSV / JSON sinks, model tables.
* ``functions`` -- column expressions (row hashes, log-gamma, bins, adjustment).
* ``operators`` -- reusable DataFrame operators (profiling, imputation, encoding,
  quantiles, sampling, network fitting, inference, metrics, structure search).
* ``plans``     -- named end-to-end jobs of the form ``job(spark, data_dir)``.
* ``streaming`` -- Structured Streaming variants of binning, scoring and counting.
"""

__version__ = "0.1.0"
