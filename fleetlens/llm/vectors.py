"""Validation expressions for vector columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))
