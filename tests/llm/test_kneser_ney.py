"""The quality model against plain Python that follows its definition."""

import math
import random
from collections import Counter, defaultdict

import pytest

from eventsieve.llm import kneser_ney

BREAK = object()


def plain_model(texts):
    """``chance(before, word)`` from nested counts, without any hashing."""
    pairs = Counter()
    for line in ([BREAK, *text.split(), BREAK] for text in texts if text and text.split()):
        pairs.update(zip(line, line[1:]))
    follows = Counter(word for _, word in pairs)

    def discounts(counts):
        have = Counter(counts.values())
        base = have[1] / max(1, have[1] + 2 * have[2])
        raw = [k - (k + 1) * base * have[k + 1] / max(1, have[k]) for k in (1, 2, 3)]
        return [max(0.1, min(k + 0.95, d)) for k, d in enumerate(raw)]

    upper, lower = discounts(pairs), discounts(follows)
    off = lambda d, n: d[min(n, 3) - 1]
    total = sum(follows.values())
    unknown = sum(off(lower, n) for n in follows.values()) / total / (len(follows) + 1)
    after = defaultdict(list)
    for (before, _), n in pairs.items():
        after[before].append(n)

    def chance(before, word):
        own = unknown + ((follows[word] - off(lower, follows[word])) / total if word in follows else 0)
        if before not in after:
            return own
        n, seen = pairs[before, word], after[before]
        return ((n - off(upper, n) if n else 0) + sum(off(upper, k) for k in seen) * own) / sum(seen)

    return chance, [BREAK, *(word for word in follows if word is not BREAK)], unknown


@pytest.mark.parametrize("frequent", [0, 3, 1 << 18])
def test_perplexity_follows_the_definition(texts, monkeypatch, frequent):
    monkeypatch.setattr(kneser_ney, "FREQUENT", frequent)
    rand = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    text = lambda pool: " ".join(rand.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=rand.randrange(1, 40)))
    learned = [text(words[:20]) for _ in range(25)] + ["", None, " \n "]
    rows = [(i, t, "en") for i, t in enumerate(learned + [text(words) for _ in range(15)] + ["new words only", "w1 " * 5000])]
    docs = texts(rows, "doc_id long, text string, lang string").repartition(3)
    chance, vocabulary, unknown = plain_model(learned)
    assert all(abs(sum(chance(b, w) for w in vocabulary) + chance(b, "?") - 1) < 1e-9 for b in [*vocabulary, "?"])
    found = {r.doc_id: r.perplexity for r in kneser_ney.perplexities(docs, *kneser_ney.train(docs.filter(f"doc_id < {len(learned)}"))).collect()}
    assert len(found) == len(rows)
    for i, t, _ in rows:
        line = [BREAK, *(t or "").split(), BREAK]
        want = math.exp(-sum(math.log(chance(*pair)) for pair in zip(line, line[1:])) / (len(line) - 1)) if len(line) > 2 else None
        assert found[i] == (want and pytest.approx(want, rel=1e-4)), t


def test_no_step_takes_every_pair(texts, monkeypatch):
    steps, written = [], kneser_ney.written
    monkeypatch.setattr(kneser_ney, "written", lambda df: steps.append(written(df)) or steps[-1])
    rand = random.Random(5)
    rows = [(" ".join(f"w{rand.randrange(300)}" for _ in range(200)),) for _ in range(20)]
    model, _ = kneser_ney.train(texts(rows, "text string"))
    sizes = [step.count() for step in steps]
    assert sum(sizes) == model.count() and max(sizes) < sum(sizes) / 2


def test_noise_is_rejected(texts):
    prose = ["the cat sat on the mat and the dog lay by the door " * 4, "the dog and the cat sat by the door on a mat " * 4]
    # The third text is corrupted on purpose.
    rows = [(1, prose[0], "en"), (2, prose[1], None), (3, "zq#x|vvk%%0q< " * 20, "en"), (4, None, "en"), (5, "", "xx"), (None, prose[0], "en")]
    docs = texts(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.kept for r in kneser_ney.judge(docs, docs.filter("doc_id < 3")).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False, 5: False, None: True}
    assert not any(r.kept for r in kneser_ney.judge(docs, docs.limit(0)).collect())
    assert kneser_ney.judge(docs.limit(0), docs).collect() == []
