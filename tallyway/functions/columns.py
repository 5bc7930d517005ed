"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream operators do not recompute it.

    Catalyst inlines a projected expression into every filter that references it, but it never inlines
    through a generator, even one that yields a single row.
    """
    return explode(array(expr))
