"""aerolog: batch and streaming analysis of airline on-time records on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the scan
and fuse each stage into generated code.
"""

__all__ = ["schema"]
