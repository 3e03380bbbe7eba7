"""churnlab: profile labelled tables and compare binary classifiers on Spark.

The library is a set of functions from DataFrame to DataFrame plus
``pyspark.ml`` estimators. The caller owns the ``SparkSession``; nothing runs
at import time and nothing prints. Only schema-sized values, class lists,
fitted models and a handful of counts ever reach the Python driver.

Subpackages
-----------
sources     readers for tables, CSV files and raw CSV extract lines
functions   column expressions shared by the operators
operators   cleaning, profiling, quantiles, encoding, sampling, models, metrics
plans       end-to-end jobs over named tables (the workflow and its stages)
streaming   Structured Streaming versions of ingestion and running metrics
"""

__all__ = ["config", "workarea"]
