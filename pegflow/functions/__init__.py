"""Column expressions that use only Spark built-ins, so they benefit from code generation."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as ``pyspark.sql.functions`` does."""
    return col(value) if isinstance(value, str) else value
