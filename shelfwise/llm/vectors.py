"""Column functions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Return true if the vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to floor(scale * x). Results remain doubles to avoid integer overflow."""
    scaled = transform(
        vector.cast("array<double>"), lambda component: component * scale
    )
    return transform(
        scaled, lambda value: when(F.abs(value) < 2**52, floor(value)).otherwise(value)
    )
