"""Column expressions for ticker symbols."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_symbol(symbol: Column) -> Column:
    """Trim spaces and uppercase only ASCII letters, so Unicode case mapping cannot alter a symbol."""
    return F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase)
