"""The filter audit against applying every order of the filters one by one."""

import random
import re
from collections import Counter
from itertools import permutations

from eventsieve.llm.filter_audit import all_steps, audit, failure_cells, plain_changes


def failing(text, is_copy):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": is_copy,
    }
    return {name for name, fail in fails.items() if fail}


def one_by_one(docs, labels):
    smallest, good, toxic = {}, set(), set()
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, quality, bad in labels:
        good |= {doc_id} if quality == 1 else set()
        toxic |= {doc_id} if bad == 1 else set()
    parts = {}
    for doc_id, text, lang in docs:
        is_copy = doc_id is not None and smallest[text or ""] < doc_id
        parts.setdefault(lang or "", []).append((doc_id, failing(text, is_copy)))
    rows, shares = [], Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = sum(name in f for _, f in members)
                alone = sum(f == {name} for _, f in members)
                lost = [sum(d in kind and d is not None for d, _ in removed) for kind in (good, toxic)]
                shares[part, name] += len(removed)
                rows.append((part, "".join(order), step, len(left), len(removed), fails - len(removed), alone, *lost))
    return {(*row, shares[row[0], row[1][row[2] - 1]]) for row in rows}


def test_every_order_matches_filtering_one_by_one(spark, texts):
    rand = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    pool = [None, "", "UPPER", "a # b", *(" ".join(rand.choices(vocabulary[: rand.choice([5, 400])], k=rand.choice([3, 199, 200, 260]))) for _ in range(20))]
    pool += [f"{text} {mark}" for text in pool[4:12] for mark in ("|", "LOUD " * 40)] + ["long " * 100_000]
    docs = [(i, rand.choice(pool), rand.choice(["en", "de", "", None])) for i in range(300)]
    docs += [docs[7], docs[7], (None, pool[5], "en"), (None, pool[5], "en")]
    labels = [(i, rand.choice([0, 1, None]), rand.choice([0, 1, None])) for i in range(0, 300, 2)] + [(4, 1, 0), (None, 1, 1)]
    frame = texts(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS part", "2 AS failed", "3 AS same")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = [tuple(row) for row in audit(failure_cells(frame, known), "ABCDE").collect()]
    assert len(found) == 3 * 600
    assert set(found) == one_by_one(docs, labels)
    empty = audit(failure_cells(frame.limit(0), known), "ABCDE")
    assert empty.collect() == []


def test_neighbour_swaps_visit_all_orders():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for place in plain_changes(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n))))


def test_one_filter():
    assert all_steps({0: (3, 1, 0), 1: (2, 1, 1)}, "X") == [("X", 1, 3, 2, 0, 2, 1, 1, 2)]
