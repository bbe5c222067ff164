"""Groups of near duplicates against comparing every pair."""

from __future__ import annotations

import random

import pytest

from eventsieve.llm import near_duplicates as near_dups
from eventsieve.llm.components import connected_components
from eventsieve.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows):
    sets = {key: shingles(text) for key, text in rows}
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {key: (len(sets[key]), find(key)) for key in sets}


@pytest.fixture(scope="module")
def edited():
    """Copies of a few texts with more and more words changed."""
    rand = random.Random(3)
    word = lambda: "".join(rand.choices("abcdefgh", k=5))
    rows = []
    for _ in range(4):
        base = [word() for _ in range(120)]
        for changes in [0, 0, 1, 2, 3, 4, 5, 6, 8, 12, 30] * 2:
            copy = list(base)
            for _ in range(changes):
                copy[rand.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    odd = [None, "", " \n\t", "one", "ONE", "one two three", "one two three", "One two Three four", "x " * 500]
    return rows + [(len(rows) + i, text) for i, text in enumerate(odd)]


@pytest.mark.parametrize("block", [3, 1024])
def test_groups_match_every_pair(texts, edited, block, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK", block)
    found = near_duplicates(texts(edited)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(edited)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_rows_without_key_and_repeated_rows(texts):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, "other")]
    kept = sorted((r.doc_id or 0, r.kept) for r in near_duplicates(texts(rows)).collect())
    assert kept == [(0, True), (1, True), (1, True), (2, False), (3, True)]


def test_dropping_keeps_columns_and_handles_no_rows(texts):
    docs = texts([(1, "same text", "x"), (2, "same text", "y")], "doc_id long, text string, component_id string")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "same text", "x")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
