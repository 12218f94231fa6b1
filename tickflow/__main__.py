"""Run one job over a table folder and write its result as Parquet.

    python -m tickflow list
    python -m tickflow <job> <root> <output>
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tickflow.jobs import catalogue


def main(argv: list[str]) -> int:
    jobs = catalogue()
    if len(argv) == 1 and argv[0] == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if len(argv) != 3 or argv[0] not in jobs:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    name, root, output = argv
    spark = SparkSession.builder.appName(f"tickflow-{name}").getOrCreate()
    jobs[name](spark, root).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
