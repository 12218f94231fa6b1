"""Observed metrics: counters collected as a side effect of running a plan.

``DataFrame.observe`` computes named aggregates while the data flows past,
without an extra pass, and reports them through query listeners (and, for
streams, in each micro-batch's progress).  The service's counters (frames
by outcome, messages consumed and rejected) are recorded this way.

The observation node also keeps filters on its output above it, so a
filter on a computed status does not get rewritten into the expressions
that computed it (which would repeat the JSON parsing per predicate).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ids = itertools.count(1)


def observe_counts(df: DataFrame, name: str, column: str, values: Sequence[str]) -> DataFrame:
    """Observe one count per value of ``column`` (plus ``total``) under a unique name.

    The name is ``{name}_{n}`` with ``n`` unique within the Python process, so
    one plan may observe several inputs.
    """
    metrics = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col(column) == F.lit(v)).alias(v) for v in values
    ]
    return df.observe(f"{name}_{next(_ids)}", *metrics)
