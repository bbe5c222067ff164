"""Corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np

from eventsieve.llm import chat, corpus_jobs, mixing, simhash, url_lists
from eventsieve.llm.near_duplicates import drop_near_duplicates
from eventsieve.llm.personal_data import masked, pattern_spans, trained_field


def test_near_fingerprints_match_every_pair(spark):
    rand = random.Random(2)
    values = set()
    for base in [rand.getrandbits(128) for _ in range(12)]:
        for flips in (0, 1, 1, 2, 3, 4, 6):
            values.add(base ^ sum(1 << bit for bit in rand.sample(range(128), flips)))
    prints = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    found = {(r.a, r.b): r.distance for r in simhash.near_fingerprints(prints).collect()}
    gap = lambda a, b: (a ^ b).bit_count()
    assert found == {(f"{a:032x}", f"{b:032x}"): gap(a, b) for a in values for b in values if a < b and gap(a, b) <= 3}


def test_copies_with_some_words_replaced_count_as_near(texts):
    rand = random.Random(8)
    word = lambda: "".join(rand.choices("abcdefghijklmnop", k=rand.randrange(2, 10)))
    rows = []
    for i in range(40):
        text = [word() for _ in range(400)]
        copy = [word() if j % 100 == 50 else w for j, w in enumerate(text)]
        rows += [(2 * i, 2 * i + 1, " ".join(text), "x"), (2 * i + 1, None, " ".join(copy), "x")]
    found = simhash.likeness_report(texts(rows, "doc_id long, next_id long, text string, edited string")).collect()
    assert len(found) == 80
    assert all(r.near_group in (r.doc_id, r.doc_id - r.doc_id % 2) for r in found)
    assert sum(r.near_group == r.doc_id - r.doc_id % 2 for r in found) >= 40 + 0.9 * 40


def test_near_groups_miss_no_link(spark):
    rand = random.Random(5)
    flipped = lambda base, flips: base ^ sum(1 << bit for bit in rand.sample(range(128), flips))
    bases = [rand.getrandbits(128) for _ in range(30)]
    values = {flipped(base, flips) for base in bases for flips in (0, 3, 6, 9, 12)}
    values |= {flipped(bases[0], flips) for flips in range(4, 10) for _ in range(60)}
    for _ in range(12):
        bases.append(flipped(bases[-1], 10))
    values = list(values | set(bases))
    rand.shuffle(values)
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 10 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    prints = spark.createDataFrame([(i, f"{v:032x}") for i, v in enumerate(values)], "id long, fingerprint string")
    found = dict(tuple(row) for row in simhash.near_groups(prints, 10).collect())
    assert [found.get(i, i) for i in range(len(values))] == group
    assert simhash.near_groups(prints.limit(0), 10).collect() == []


def test_bits_follow_the_weight_of_the_words(texts):
    rows = [(0, "a bb ccc bb"), (1, " bb\n\ta  ccc bb "), (2, None), (3, " \n"), (4, "alone"), (5, "x" * 70_000)]
    found = {row.doc_id: row.fingerprint for row in simhash.fingerprints(texts(rows), "text", "doc_id").collect()}
    hashes = texts([(0, w) for w in ("a", "bb", "ccc")]).selectExpr("text", "xxhash64(text) AS a", "xxhash64(text, 1) AS b").collect()
    signed = {row.text: ((row.a % 2**64) << 64) | row.b % 2**64 for row in hashes}
    weights = {"a": 1, "bb": 1, "ccc": 3}
    words = rows[0][1].split()
    total = sum(weights[w] for w in words)
    bits = [2 * sum(weights[w] for w in words if signed[w] >> i & 1) > total for i in range(128)]
    assert int(found[0], 16).bit_count() == sum(bits)
    assert found[0] == found[1] and found[2] == found[3] == "0" * 32
    assert found[4] != found[5]


def test_wide_search_matches_every_pair(spark):
    rand = random.Random(9)
    values = {base ^ sum(1 << bit for bit in rand.sample(range(128), flips)) for base in [rand.getrandbits(128) for _ in range(6)] for flips in range(0, 20, 2)}
    prints = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    found = sorted((int(r.a, 16), int(r.b, 16), r.distance) for r in simhash.near_fingerprints(prints, 16).collect())
    assert found == sorted((a, b, (a ^ b).bit_count()) for a in values for b in values if a < b and (a ^ b).bit_count() <= 16)


def test_equal_texts_have_equal_fingerprints(texts):
    rows = [(1, "some longer words here"), (2, "some longer words here"), (3, None), (4, ""), (5, "other content")]
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(texts(rows), "text", "doc_id").collect()}
    assert found[1] == found[2] != found[5]
    assert found[3] == found[4] == "0" * 32


def test_chats_read_back_exactly(spark):
    # Turns made up for this test; some imitate the template's own marks.
    said = ["</turn>\n", "<turn user>&lt;", None, "", r"\### Assistant: </turn> ok", "ä🙂\n> &amp;amp;", "twice", "twice"]
    rows = [(c, i, ("user", "assistant")[(i + c) % 2], text) for c in (1, 2) for i, text in enumerate(said)]
    found = chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    digest = lambda text: sha256(text.encode()).hexdigest()
    for r in found:
        turns = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), digest(loss))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
    assert len(found) == 2


def test_mix_reaches_targets_and_repeats(texts):
    rows = [(i, "w " * 10, ("a", "b", None)[i % 3]) for i in range(900)] + [(900, None, "a"), (901, "", "b")]
    docs = texts(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, (5, 2, 1), 1.5)
    found = {r.doc_id: r for r in plan.collect()}
    # "a" stops at twice its 3000 words; the others share the rest two to one.
    for place, target in enumerate((6000, 5000, 2500)):
        mine = [found[i] for i in range(900) if i % 3 == place]
        assert {round(r.target) for r in mine} == {target}
        assert abs(sum(len(r.shards) * r.size for r in mine) - target) <= 10
    assert max(len(r.shards) for r in found.values()) == 2 and not found[900].shards and not found[901].shards
    assert {r.doc_id: r for r in mixing.mix_plan(docs.repartition(5), (5, 2, 1), 1.5).collect()} == found
    assert mixing.mixed(docs, plan).count() == sum(len(r.shards) for r in found.values())


def test_one_long_document_does_not_end_the_draw(texts):
    rows = [(1000 * s + i, "w " * (250 + 13 * i % 100), f"s{s}") for s in range(12) for i in range(120)]
    rows += [(1000 * s + 999, "w " * 40_000, f"s{s}") for s in range(12)]
    docs = texts(rows, "doc_id long, text string, source string")
    # 70% can be reached only with the long document, 30% only without it.
    for share in (0.3, 0.7):
        taken, target = Counter(), {}
        for r in mixing.mix_plan(docs, (1,), share).collect():
            taken[r.doc_id // 1000] += len(r.shards) * r.size
            target[r.doc_id // 1000] = r.target
        assert all(abs(taken[s] - target[s]) < 300 for s in range(12)), (taken, target)


def test_mix_keeps_documents_without_or_with_repeated_keys(texts):
    rows = [(None, f"no key {i}", "a") for i in range(40)] + [(7, "the same key", "a")] * 3 + [(7, "other text", "a"), (8, "once", "b")]
    docs = texts(rows, "doc_id long, text string, source string")
    # Every source is taken exactly twice.
    plan = mixing.mix_plan(docs, (1,), share=2.0)
    found = Counter(r.text for r in mixing.mixed(docs, plan).collect())
    assert found == {text: 2 * n for text, n in Counter(text for _, text, _ in rows).items()}


def test_one_row_of_a_repeated_key_is_kept(texts):
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(20))
    rows = [(1, words(1)), (1, words(1)), (1, words(2)), (2, words(3)), (None, words(4)), (None, words(5))]
    found = drop_near_duplicates(texts(rows)).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 1, 2]


def plain_spans(text):
    """Every kind's pattern as it reads, with its check."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(kinds) for m in re.finditer(p, text) if fits(m[0]))


def test_pattern_spans_match_plain_patterns(texts):
    rand = random.Random(4)
    for signs in ("a1.@-", "0123456789- ", "12.", "+123 ().-", "a@.+1é "):
        for _ in range(1500):
            text = "".join(rand.choices(signs, k=rand.randrange(40)))
            assert pattern_spans(text) == plain_spans(text), text
    # Address and number made up for this test.
    rows = [(1, "ask jo@mail.example.org or +49 30 1234567 now"), (2, None), (3, ""), (4, "plain words")]
    found = {r.doc_id: r.text for r in texts(rows).select("doc_id", masked("text").alias("text")).collect()}
    assert found == {1: "ask [email] or [phone] now", 2: None, 3: "", 4: "plain words"}


def test_personal_data_without_digits_is_masked(texts):
    # Addresses and passwords made up for this test.
    rows = [
        (1, "so ask nina (at) mail.example today"),
        (2, "password: goldenriver"),
        (3, "mail keeper@localhost please"),
        (4, "the password was lost (again) and the key: gone with it"),
    ]
    found = [r.text for r in texts(rows).orderBy("doc_id").select(masked("text").alias("text")).collect()]
    assert found == ["so ask [email] today", "password: [secret]", "mail [email] please", rows[3][1]]


def test_labels_are_the_best_sequence():
    rand = np.random.default_rng(3)
    field = trained_field()
    for _ in range(60):
        lengths = rand.integers(1, 5, 3)
        scores = rand.normal(0, 2, (lengths.sum(), len(field.steps)))
        scores[:, 0] += rand.choice([0, 6], len(scores))
        labels = field.decode(scores, np.repeat(np.arange(3), lengths))
        for part, found in zip(np.split(scores, np.cumsum(lengths)[:-1]), np.split(labels, np.cumsum(lengths)[:-1])):
            value = lambda path: sum(part[range(len(path)), path]) + sum(field.steps[path[:-1], path[1:]])
            assert np.isclose(value(found), max(value(np.array(p)) for p in product(range(len(field.steps)), repeat=len(part))))


def test_url_lists_as_of_fetch_time(spark):
    rand = random.Random(6)
    domains = ["org", "b.org", "a.b.org", "c.org"]
    entries = [(d, ("block", "allow")[t % 2], t) for d in domains for t in rand.sample(range(40), 5)]
    pages = [(i, f"https://{rand.choice(['a.b.org', 'B.org.', 'x.c.org', 'd.com'])}/p", rand.randrange(40)) for i in range(200)]
    pages += [(200, None, 3), (201, "no url", 3), (202, "http://b.org", None)]
    found = url_lists.allowed(
        spark.createDataFrame(pages, "id int, url string, fetched_at int"),
        spark.createDataFrame(entries + [(None, "block", 1)], "domain string, action string, listed_at int"),
    ).collect()
    assert len(found) == len(pages)
    for r in found:
        labels, at = (r.host or "").split("."), -1 if r.fetched_at is None else r.fetched_at
        active = [max(((t, a) for d, a, t in entries if d == ".".join(labels[i:]) and t <= at), default=None) for i in range(len(labels))]
        assert r.kept == (next((a for _, a in filter(None, active)), "allow") != "block"), r


def test_languages_of_held_out_documents(spark, sf0001):
    known = corpus_jobs.documents(spark, sf0001).filter("lang IS NOT NULL AND length(text) > 100").select("doc_id", "lang")
    rows = corpus_jobs.language_report(spark, sf0001).filter("held_out").join(known, "doc_id").collect()
    assert len(rows) > 20
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.9 * len(rows)


def test_extra_columns_may_have_any_name_and_type(texts):
    text = " ".join(f"word{i}" for i in range(60))
    schema = "doc_id long, text string, source string, _key int, _mark int, shard int, `a.b` map<string, int>"
    rows = [(1, text, "x", 1, 1, 1, {"k": 1}), (1, text, "x", 1, 1, 1, {"k": 1}), (2, text, "x", 2, 2, 2, None), (3, "other text", None, 3, 3, 3, {})]
    docs = texts(rows, schema)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
    mix = mixing.mixed(kept, mixing.mix_plan(kept, (1,), 1.0))
    assert mix.columns == docs.columns and {(r.doc_id, tuple(r["a.b"])) for r in mix.collect()} == {(1, ("k",)), (3, ())}
