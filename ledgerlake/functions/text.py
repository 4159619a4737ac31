"""Text normalisation for category columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_category(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces and upper-case.

    Only the plain space is stripped: tabs, no-break spaces and inner double spaces
    survive, so ``'Motor\\t'`` and ``'MOTOR'`` remain different values. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
