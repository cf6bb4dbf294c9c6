"""Case-insensitive string matching.

Regular expressions avoid the case-converted copy that ``upper`` and ``ilike`` make of each string.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col


def equals_ignoring_case(column: str, text: str) -> Column:
    """Check whether the column equals ``text``, ignoring case. Whitespace is not trimmed."""
    return col(column).rlike(rf"(?iu)\A{re.escape(text)}\z")


def ilike_contains(column: str, pattern: str) -> Column:
    """Match like ``column ILIKE '%pattern%'``, where an underscore matches any single character."""
    return col(column).rlike(
        "(?isu)" + ".".join(re.escape(part) for part in pattern.split("_"))
    )
