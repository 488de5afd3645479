"""Emergency-dispatch analytics on Spark.

The package lands raw dispatch CSV, types and stamps it, loads a date-partitioned
curated table, builds a star schema with deterministic hashed keys and a generated
calendar, checks those keys, and reports response times and many other measures
over the records. Every job is a Spark DataFrame plan; nothing passes whole
through the driver.
"""

from response_mart.session import prepare, shared_root, new_run_dir

__all__ = ["prepare", "shared_root", "new_run_dir"]
