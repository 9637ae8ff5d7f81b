"""sparklab: analytics jobs on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames (usable with
``df.transform``).  ``sparklab.plans`` holds the end-to-end jobs, each a
function ``(spark, data_dir) -> DataFrame`` that reads Parquet tables from
``data_dir``.
"""

__version__ = "0.1.0"
