"""The filter audit against a brute-force run of every order, on made-up texts."""

from __future__ import annotations

import re
from itertools import permutations

from tickflow.llm import filter_audit as FA

DOCS = "doc_id bigint, text string, source string, part string, mask string, good int"
LABELS = "doc_id bigint, quality int, toxic int, text string"
WORD = r"[^\x20\x09-\x0D]+"


def _rows() -> tuple[list[tuple], list[tuple]]:
    long = " ".join(f"w{i}" for i in range(250))
    texts = [
        long, long, long + " #", long.upper(), "a " * 300, "A B", "", None, "", "few words | here", "few words | here",
        " \n" + long + "\t", "a b\x1c c " * 200, "É" * 50 + "A", " ".join(f"w{i}" for i in range(199)), "a b " * 100 + " ".join(map(str, range(200))),
    ]
    rows = [(i, t, ("web", "books", None, "")[i % 4], "p", "m", 1) for i, t in enumerate(texts)]
    rows += [rows[0], (0, "other text under the same id", *rows[0][2:]), (3, long, "books", None, None, None), (-7, texts[4], "web", None, None, None)]
    rows += [(None, long, "web", None, None, None), (None, long, "web", None, None, None), (None,) * 6]
    labels = [(i, i % 2, int(i % 3 == 0), "t") for i in range(12)] + [(0, 1, 0, "t"), (None, 1, 1, "t"), (5, None, None, None), (99, 1, 1, "t")]
    return rows, labels


def _expected(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    last = 1 << 62
    marks: dict = {}
    for i, quality, toxic, _ in labels:
        if i is not None:
            good, bad = marks.get(i, (False, False))
            marks[i] = (good or quality == 1, bad or toxic == 1)
    docs = []
    for doc_id, text, source, *_ in rows:
        t, own = text or "", last if doc_id is None else doc_id
        words = re.findall(WORD, t)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": any((r[1] or "") == t and (last if r[0] is None else r[0]) < own for r in rows),
        }
        docs.append((source or "", {x for x, f in fails.items() if f}, *marks.get(doc_id, (False, False))))
    out = []
    for part in {d[0] for d in docs}:
        mine, removed_by = [d for d in docs if d[0] == part], dict.fromkeys("ABCDE", 0)
        steps = []
        for order in map("".join, permutations("ABCDE")):
            for k, x in enumerate(order):
                gone = set(order[:k])
                removed = [d for d in mine if x in d[1] and not d[1] & gone]
                removed_by[x] += len(removed)
                steps.append((part, order, k + 1, sum(not d[1] & (gone | {x}) for d in mine), len(removed),
                              sum(x in d[1] and bool(d[1] & gone) for d in mine), sum(d[1] == {x} for d in mine),
                              sum(d[2] for d in removed), sum(d[3] for d in removed)))
        out += [(*s, removed_by[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_equals_brute_force(spark):
    rows, labels = _rows()
    cells = FA.mask_cells(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    got = FA.filter_orders(cells)
    assert got.columns == ["part", "filter_order", "step", *FA.METRICS, "shapley"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, labels)


def test_more_parts_than_the_row_limit_of_recursive_queries(spark):
    cells = spark.range(40).selectExpr("concat('s', id) part", "3 mask", "id docs", "0L good", "0L toxic")
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    try:
        assert FA.filter_orders(cells).count() == 40 * 600
        assert spark.conf.get(key) == "1000"
    finally:
        spark.conf.set(key, before)


def test_empty_tables(spark):
    assert FA.filter_orders(FA.mask_cells(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))).collect() == []
