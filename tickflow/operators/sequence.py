"""Ordered scans over long series, split into chunks so no task holds a whole series.

Several jobs walk a series in order: the previous sample of a counter, the
running maximum of event time along the trade log, the last connection
state, a cumulative count of durations.  ``Window.partitionBy(series)``
would put a whole series into one task, and a global order (the trade log)
would put everything into one task.

Here each series is cut into chunks by an order-preserving ``chunk`` column
(a time bucket, a sequence range, a value bucket).  The scan runs inside
each (series, chunk) partition, one row per chunk summarises it, a scan
over that small summary table gives each chunk the carry of all earlier
chunks, and a join on (series, chunk) adds the carry back.  The only wide
dependency on all rows is the hash exchange on (series, chunk), which the
join reuses.

Scan kinds:

* ``"prev"`` - value of the previous row (null on the first row of a series).
* ``"sum"``, ``"max"``, ``"min"`` - running aggregate.
* ``"last"`` - last non-null value.

``inclusive=True`` counts the current row; ``False`` covers strictly
earlier rows.  ``"prev"`` always looks at the previous row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _agg(kind: str, col: Column) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    if kind == "last":
        return F.last(col, ignorenulls=True)
    raise ValueError(f"unknown scan kind {kind}")


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(carry, within)
    if kind == "min":
        return F.least(carry, within)
    return F.coalesce(within, carry)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    specs: Sequence[tuple[str, str, Column | str]],
    inclusive: bool = True,
    drop_copies: bool = False,
) -> DataFrame:
    """Add one column per ``(name, kind, column)`` spec: an ordered scan per series.

    ``keys`` name the series (null key values form their own series), ``order``
    orders rows within a series, and ``chunk`` must be monotone in that
    order within each series.  With ``dedup``, rows equal in the series and
    those columns are copies and count once; the deduplication reuses the
    scan's hash exchange on (series, chunk) instead of shuffling again.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # One non-null series key: a struct compares null fields as equal, so
    # the join below is a plain equi-join that reuses the window's exchange.
    series = F.struct(*keys) if keys else F.lit(0)
    # The key columns travel inside the struct only, so the carry branch
    # below needs the same columns as the row branch whenever every other
    # column feeds the scan, and Spark reuses the exchange instead of reading
    # and deduplicating the input twice.
    payload = [c for c in df.columns if c not in keys]
    staged = df.select(series.alias("__series"), chunk.alias("__chunk"), *payload)
    part = ["__series", "__chunk"]
    if drop_copies:
        # Copies agree in every column: a hash distinct drops them, and the
        # exchange on (series, chunk) already clusters every copy together.
        staged = staged.repartition(*part).distinct()
    w = Window.partitionBy(*part).orderBy(*order_cols)
    w_run = w.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_part = Window.partitionBy(*part)

    exprs: list[Column] = []
    totals: list[tuple[str, str]] = []
    for name, kind, col in specs:
        c = F.col(col) if isinstance(col, str) else col
        if kind == "prev":
            exprs.append(F.lag(F.struct(c.alias("v"))).over(w).alias(f"__in_{name}"))
            exprs.append(F.struct(c.alias("v")).alias(f"__tot_{name}"))
        else:
            exprs.append(_agg(kind, c).over(w_run).alias(f"__in_{name}"))
            if inclusive:
                totals.append((name, f"__in_{name}"))
                continue
            exprs.append(_agg(kind, c).over(w_incl).alias(f"__tot_{name}"))
        totals.append((name, f"__tot_{name}"))
    staged = staged.select(
        "*",
        *exprs,
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(w_part).alias("__n"),
    )

    kinds = {name: kind for name, kind, _ in specs}
    w_chunks = Window.partitionBy("__series").orderBy("__chunk")
    carry_cols = []
    for name, tot in totals:
        if kinds[name] == "prev":
            carry_cols.append(F.lag(tot).over(w_chunks).alias(f"__carry_{name}"))
        else:
            carry_cols.append(
                _agg(kinds[name], F.col(tot))
                .over(w_chunks.rowsBetween(Window.unboundedPreceding, -1))
                .alias(f"__carry_{name}")
            )
    carry = staged.where(F.col("__rn") == F.col("__n")).select(*part, *carry_cols)
    joined = staged.join(carry, on=part, how="left")

    out = []
    for name, kind, _ in specs:
        within = F.col(f"__in_{name}")
        carried = F.col(f"__carry_{name}")
        if kind == "prev":
            out.append(F.coalesce(within, carried).getField("v").alias(name))
        else:
            out.append(_combine(kind, carried, within).alias(name))
    restored = {k: F.col("__series").getField(k).alias(k) for k in keys}
    return joined.select(*[restored.get(c, F.col(c)) for c in df.columns], *out)
