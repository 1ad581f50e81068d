"""What filters remove in every order, against applying them one by one. All texts are made up for the tests."""

import itertools
import random
import re

from tierline.llm import filter_audit

DOCS = "doc_id long, text string, source string, part int, good string, fails string"


def failing(docs):
    """By brute force: each row's failed filters, and what was asked of the row."""
    first = {}
    for n, (doc_id, text, *_) in enumerate(docs):
        key = (doc_id is not None, doc_id or 0, docs[n][2] or "", n)
        first[text or ""] = min(first.get(text or "", key), key)
    out = []
    for n, (_, text, *_) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text][-1] != n,
        }
        out.append({f for f, failed in fails.items() if failed})
    return out


def brute_force(docs, labels):
    fails, rows = failing(docs), {}
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    for part in {d[2] or "" for d in docs}:
        here = [(f, *marks.get(d[0], (False, False))) for d, f in zip(docs, fails) if (d[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = here
            for step, f in enumerate(order, 1):
                removed, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                shapley[f] += len(removed)
                failed = sum(f in d[0] for d in here)
                alone = sum(d[0] == {f} for d in here)
                rows[part, order, step] = (len(left), len(removed), failed - len(removed), alone, sum(d[1] for d in removed), sum(d[2] for d in removed))
        for order, step in itertools.product(map("".join, itertools.permutations("ABCDE")), range(1, 6)):
            rows[part, order, step] += (shapley[order[step - 1]],)
    return rows


def test_every_order_equals_filtering_step_by_step(spark):
    r = random.Random(3)
    prose = lambda n, words: " ".join(r.choice(words) for _ in range(n))
    many, few = [f"wort{i}é" for i in range(2000)], ["a", "b", "C"]
    texts = [prose(r.choice([20, 199, 200, 400]), r.choice([many, many, few])) + r.choice(["", "", " #", " ABCDEFGHIJKLMNOPQ" * 9]) for _ in range(60)]
    texts += [None, "", " \n", *texts[:15], *texts[:5], "x" * 300_000]
    docs = [(i, t, r.choice(["web", "book", None, ""]), 1, "x", "y") for i, t in enumerate(texts)]
    docs += [(None, texts[3], "web", 1, "x", "y")]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 90, 2)]
    r.shuffle(docs)
    frames = spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failure_cells(*frames)).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == brute_force(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_repeated_rows_are_copies_and_an_empty_table_has_no_part(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "same", "a", 0, "", "")] * 3, DOCS)
    cells = {r.fails: (r.documents, r.good, r.toxic) for r in filter_audit.failure_cells(docs, labels).where("documents > 0").collect()}
    assert cells == {1: (1, 1, 1), 1 | 16: (2, 2, 2)}
    assert filter_audit.audit(filter_audit.failure_cells(docs.limit(0), labels)).count() == 0
