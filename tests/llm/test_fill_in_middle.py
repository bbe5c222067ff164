"""Fill-in-the-middle against cutting by a pattern, and rebuilt exactly."""

import random
import re
from hashlib import sha256

from eventsieve.llm.fill_in_middle import arranged, restored

# Made-up texts with odd characters, sentinels, parts of sentinels and lone letters.
ODD = [None, "", "a", "é", "a<S>b", "<P", "S>", "<<P>>", "x<", "><M", "日本 語a", "\n\t", "ábc 1", "👍🏽ok", "word " * 40_000]


def by_pattern(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    first, last = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, last), (last, n)))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_arranged_and_rebuilt(texts):
    rand = random.Random(1)
    made = ["".join(rand.choices("abZ <>PSM1é漢\n", k=rand.randrange(60))) for _ in range(400)]
    rows = [*enumerate(ODD + made), (3, "again"), (3, "again"), (None, "no key at all")]
    frame = texts(rows).select("doc_id", "text", arranged("text", "doc_id").alias("m"))
    found = frame.select("doc_id", "text", "m.*", restored("m.output", "m.form").alias("restored")).collect()
    assert len(found) == len(rows)
    forms = set()
    for row in found:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == by_pattern(row.doc_id, row.text)
        assert row.restored == (row.text or "")
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_no_texts_give_no_rows(texts):
    frame = texts([]).select(arranged("text", "doc_id").alias("m"))
    assert frame.select(restored("m.output", "m.form")).collect() == []
