"""Keep computed columns computed once.

Catalyst pushes a filter below the projection that defines its columns and
substitutes their definitions into the predicate. For cheap columns that
is a win; for parsed JSON it means parsing every row again for each
use. A one-element ``inline`` is a Generate node, which predicates do
not cross, so the columns above it are evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, with filters kept above this point."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
