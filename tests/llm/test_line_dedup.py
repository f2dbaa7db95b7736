"""Line removal against a plain first-occurrence scan."""

from __future__ import annotations

import random
from collections import defaultdict

from churnscope.llm.line_dedup import deduplicate_lines

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def line_key(line):
    return line.strip(" \t\n\x0b\f\r").translate(UPPER_TO_LOWER)


def brute_force(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(line_key(x)) < 10 or i == min(holders[line_key(x)])]
        out.append((i, len(lines), len(lines) - len(stays), "\n".join(stays)))
    return sorted(out)


def test_matches_brute_force(spark):
    # Made-up lines: repeats that differ in case, in outer white space, in accents, and short ones.
    rng = random.Random(2)
    pool = ["Shared line number %d" % i for i in range(30)] + ["ÀÉÎ line %d!" % i for i in range(9)] + ["short", "", " "]
    vary = [str, str.upper, lambda x: f" {x}\t", lambda x: x + "\r", lambda x: x.replace("É", "é"), lambda x: " " + x]
    rows = [(i, "\n".join(rng.choice(vary)(rng.choice(pool)) for _ in range(rng.randrange(1, 9)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "\n".join(f"line of many {i % 150}" for i in range(400)))]
    rows += [(204, "\n".join(f"line of many {i}" for i in range(300))), (-5, pool[0]), rows[7]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, dropped string")
    got = deduplicate_lines(docs.repartition(6))
    assert sorted(tuple(r) for r in got.select("doc_id", "n_lines", "n_dropped", "text").collect()) == brute_force(rows)


def test_rows_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "some repeated line"), (9, "some repeated line")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in deduplicate_lines(docs).collect()} == {None: "", 9: "some repeated line"}


def test_empty_table(spark):
    assert deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
