"""Text column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def lower_ascii(column: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, ascii_uppercase, ascii_lowercase)
