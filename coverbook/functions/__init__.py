"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as built-in Spark functions do."""
    return F.col(col) if isinstance(col, str) else col


def computed_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters reference it.

    Catalyst inlines an expression into each filter that it pushes below a projection. Wrapping an
    expensive expression in a generator blocks this predicate pushdown.
    """
    return explode(array(expr))
