"""The filter audit against filters run one after another, in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from campusflow.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows() -> list:
    """Made-up documents: short, repetitive, shouting, with markup, copies of each other, and odd rows."""
    draw, words, out = random.Random(3), [f"w{i}" for i in range(300)], []
    for i in range(300):
        text = draw.choices(words[:draw.choice([20, 300])], k=draw.choice([10, 49, 50, 80]))
        text = [w.upper() if draw.random() < draw.choice([0, .3]) else w for w in text]
        text += ["a|b"] * draw.choice([0, 0, 1])
        out.append((i, " ".join(text), draw.choice(["s", "t", None])))
    out += [(1000 + i, out[i % 9][1], draw.choice(["s", "", None])) for i in range(60)]
    return out + [(400, None, "s"), (401, "", "t"), (402, " \n", "ü"), (None, out[0][1], "s"), (3, out[3][1], "s"), (500, "é " * 80 + "A", "s")]


def failed(text: str, doc_id, firsts: dict) -> set:
    words = WORD.findall(text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and firsts[text] < doc_id}
    return {k for k, fails in tests.items() if fails}


def test_every_order_equals_filters_run_one_by_one(spark):
    made = rows()
    good = {i for i, _, _ in made if i is not None and i % 3 == 0}
    firsts = {}
    for i, text, _ in made:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    docs = spark.createDataFrame([(*r, "x") for r in made], "doc_id long, text string, source string, failed string")
    found = filter_audit.audit(filter_audit.failed_filters(docs), groups={"good": F.col("doc_id") % 3 == 0}).collect()
    got = {(r.part, r.filter_order, r.step): r for r in found}
    parts = {s or "" for _, _, s in made}
    assert len(found) == len(got) == 600 * len(parts)
    for part in parts:
        docs = [(i, failed(text or "", i, firsts)) for i, text, source in made if (source or "") == part]
        summed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, letter in enumerate(order, 1):
                out = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(out), sum(letter in d[1] for d in gone))
                assert (r.unique_fails, r.good_lost) == (sum(d[1] == {letter} for d in docs), sum(d[0] in good for d in out))
                gone += out
                summed[letter] += len(out)
        assert all(r.shapley == summed[r.filter_order[r.step - 1]] for r in found if r.part == part)


def test_one_filter_and_empty_tables(spark):
    failures = spark.createDataFrame([("p", 1), ("p", 0), ("p", 1)], "part string, failed int")
    assert [tuple(r) for r in filter_audit.audit(failures, "A").collect()] == [("p", "A", 1, 1, 2, 0, 2, 2)]
    assert filter_audit.audit(failures.where("false"), "AB").count() == 0
