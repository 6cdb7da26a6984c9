"""tablewright: batch data preparation and data quality on Apache Spark.

Operators are plain functions from DataFrame to DataFrame (``operators``,
``functions``), readers and writers live in ``sources``, and the jobs built
from them live in ``plans`` (batch) and ``streaming`` (incremental).
"""

__version__ = "0.1.0"
