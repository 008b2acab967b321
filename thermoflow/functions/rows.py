"""Row selection that keeps computed columns computed once.

``df.where(cond)`` on a column computed by earlier projections lets the
optimizer push the predicate below those projections, re-inlining (and
re-evaluating) the whole computation inside the filter.  Selecting rows
through a generator - ``inline`` of a one-element array, or of null -
is a barrier for predicate pushdown, so the computation runs once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, cond: Column, cols: Sequence[Column | str]) -> DataFrame:
    """Rows where ``cond`` holds, projected to ``cols`` (named columns or aliased expressions)."""
    fields = [F.col(c).alias(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.when(cond, F.array(F.struct(*fields)))))
