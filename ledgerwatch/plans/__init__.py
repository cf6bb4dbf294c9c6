"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that passes the tables to an operator or a job.
Jobs run in a temporary warehouse and their output is read back from it, so the input directory is
never modified. Queries expressible in SQL have an equivalent ``<query>.sql`` next to the function.
"""

from datetime import datetime

# Default reference timestamp that the queries treat as the current time.
DEFAULT_AS_OF = datetime(2025, 3, 31, 18)
