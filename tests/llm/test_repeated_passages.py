"""Removal of repeated passages against a brute-force version, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tickflow.llm import repeated_passages as RP

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id bigint, text string, source string, hashes string, place int, `known` string"


def _prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))


def _expected(rows: list[tuple], width: int) -> list[tuple]:
    words = [re.findall(WORD, r[1] or "") for r in rows]
    holders: dict[tuple, set] = {}
    for r, w in zip(rows, words):
        if r[0] is not None:
            for i in range(len(w) - width + 1):
                holders.setdefault(tuple(w[i : i + width]), set()).add(r[0])
    out = []
    for r, w in zip(rows, words):
        gone = set()
        for i in range(len(w) - width + 1):
            if r[0] is not None and min(holders[tuple(w[i : i + width])]) < r[0]:
                gone |= set(range(i, i + width))
        out.append((r[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def _rows() -> list[tuple]:
    shared, other = _prose(70, 1), _prose(50, 2)
    texts = [
        _prose(100, 3) + " " + shared, shared, shared.upper(), f"{shared}\n\n{other}", f"{other} {other} {other}",
        _prose(30, 4) + "\t" + other + "\x0b" + _prose(20, 5), other + " " + _prose(5000, 6) + " " + shared, _prose(49, 7), _prose(49, 7),
        None, "", " \n ", "one", "same " * 200, "same " * 120, "\x1c odd\x85blanks\xa0here " * 20, "x" * 100_000, "日本語 👍 " * 60,
    ]
    rows = [(i, t, "s", "h", 1, "k") for i, t in enumerate(texts)]
    rows += [(100 + i, f"{_prose(10, 50 + i)} {shared} {_prose(3, 90 + i)}", None, None, None, None) for i in range(40)]
    return rows + [rows[3], (1, other, *rows[0][2:]), (None, shared, *rows[0][2:]), (None,) * 6, (-5, other[:-3], *rows[0][2:])]


@pytest.mark.parametrize("width,pack", [(50, 2_000_000), (50, 300), (7, 1000)])
def test_equals_brute_force(spark, monkeypatch, width, pack):
    monkeypatch.setattr(RP, "PACK_WINDOWS", pack)
    rows = _rows()
    found = RP.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), width)
    got = found.selectExpr("doc_id", "n_words", "aggregate(removed, 0L, (n, r) -> n + r.end - r.start)", "kept").collect()
    assert sorted(map(tuple, got), key=repr) == _expected(rows, width)


def test_intervals_are_maximal(spark):
    a, b = _prose(50, 1), _prose(50, 2)
    rows = [(1, f"{a} x"), (2, f"y {b}"), (3, f"{a} {b} end"), (4, f"{a} gap {b}")]
    found = {r.doc_id: [tuple(x) for x in r.removed] for r in RP.without_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: [], 2: [], 3: [(0, 100)], 4: [(0, 50), (51, 101)]}


def test_empty_table(spark):
    assert RP.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
