"""Repetition measures against counting by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

from eventsieve.llm.repetition import drop_repetitive, quality_report


def by_hand(text, min_repeat=8):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)

    def covered(width):
        """Words inside windows of this width that the text holds twice or more."""
        windows = [tuple(words[i : i + width]) for i in range(n - width + 1)]
        seen = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(width)})

    longest = max((w for w in range(min_repeat, n) if covered(w)), default=0)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        covered(3),
        covered(min_repeat),
        longest,
    )


def test_measures_match_counting_by_hand(texts):
    rand = random.Random(5)
    made = []
    for _ in range(60):
        parts = [" ".join(rand.choices(["a", "bé", "c#", "語", "d"], k=rand.randrange(1, 14))) for _ in range(4)]
        made.append("".join(rand.choice(parts) + rand.choice([" ", "\n", "\n\n", "\t"]) for _ in range(rand.randrange(12))))
    rows = list(enumerate([None, "", "\n \n", "one", "x " * 300, "x\r\nx\nx", *made]))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")
    found = {r.doc_id: r for r in quality_report(texts(rows)).collect()}
    for key, text in rows:
        assert tuple(found[key][name] for name in names) == by_hand(text), text
        size, repeats = found[key].n_words, found[key].n_repeat_words
        assert found[key].base_failed == (size < 50 or 100 * repeats > 50 * size)
        assert not (found[key].base_failed and found[key].kept)


def test_clean_text_stays_and_long_repeat_goes(texts):
    clean = " ".join(f"w{i}" for i in range(900))
    passage = " ".join(f"p{i}" for i in range(250))
    rows = [(1, clean, 5), (1, clean, 5), (None, clean, 6), (2, f"{passage} {clean} {passage}", 7), (3, None, 8)]
    docs = texts(rows, "doc_id long, text string, n_words int")
    assert sorted((r.doc_id or 0, r.n_words) for r in drop_repetitive(docs).collect()) == [(0, 6), (1, 5), (1, 5)]
    assert drop_repetitive(docs.limit(0)).count() == 0
