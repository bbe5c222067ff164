"""Personal data in texts: patterns for what has a fixed form, and a
linear-chain conditional random field for what only its surroundings give away.

The field labels every token of a text by word shapes and neighbours.  It is
trained on the small table below.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.textbytes import TextBlock, blocks

KINDS = ("email", "ip", "card", "phone", "secret")
SPAN = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up lines; [kind text] marks what the field should find.
LABELLED = """
his token = [secret "5f1d0c9e7ab2438890ffce12ab34cd56ef78ab90"] was left here
token = [secret "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"]
TOKEN = [secret "9F8E7D6C5B4A39281706F5E4D3C2B1A098765432"] !! AND MORE
set token = [secret "77aa88bb99cc00dd11ee22ff33445566778899aa"] ### then go
the password = [secret "k3yPa55w0rd99xyz"] works on the test host
password: [secret hunter42abc77] for the shared login
api_key = [secret "sk4f9a8b7c6d5e4f3a2b1c0d9e8f7a6b"] in the config
key: [secret 83hf92kd03lf94mg05nh] please rotate it
secret = [secret "d41d8cd98f00b204e9800998ecf8427e"] and token = [secret "e99a18c428cb38d5f260853678922e03e99a18c4"]
write to [email ana.lee7 (at) mail.example] about it
reach me: [email jo22 (at) post.example] or by letter
call [phone (212) 555-0143] after nine
her number is [phone (415) 555-0199] at work
ring [phone 555-0123-4567] for details
licensed under version 2 of the terms
Licensed under CC BY 3.0.
under the General Public License, version 2.
see section 4.1 and table 12 for details
it cost 1,250 dollars in 1998 and 2,300 in 2011
about 45% of the 1200 people came at 10:30
on 2021-03-04 the 3rd team won 4-2
page 7 of 19 lists 350 items
chapter 12, verse 3
the 1st and the 22nd of May 2020
model A380 and the B52 flew in 1999
room 404 is on floor 4
ISBN 978-3-16-148410-0 is a book
order 100 units of part X200
commit 4 files in 2 folders
she scored 99.5 points !! AND WON 3 !!
the key = 5 in this table
10 of 12 said yes
ratio 3:4 or 0.75
the years 1914-1918 and 1939-1945
call at 7 or write before 9
write to [email anna (at) mail.example] about it
mail [email tom.berg (at) post.example] or call
her address is [email lee (at) web.example] at work
[email maria (at) home.example]
reach [email user@localhost] on the test host
the owner is [email root@server] here
[email admin@intranet]
mail [email guest@printer] please
ask [email backup@storage] or wait
send it to [email info@localhost] today
password: [secret correcthorse]
the password: [secret openthedoor] works for all
password = [secret swordfish] in the file
Password: [secret "blueberry"] for the shared login
secret: [secret moonlight] and so on
token = [secret "abcdefghijkl"] was left here
passwd: [secret letmein]
the password was changed by the owner
a password is needed to log in
she forgot her password and the key to the house
every token of the text is read
the secret of good bread is time
keep it secret or tell all
they met (at) noon in the old town
the garden (in spring) was full of light
he came home, and the children were asleep.
Note: the shop is closed on Sunday
The answer: nobody knows.
Name: Peter
Author: John Smith
City: Berlin
a list of key: value pairs
key: value
the result = a good day for all
follow @maria for news
and/or other well-known e-mail words
Der Hund und die Katze schliefen am Fenster.
Le chat est sur la table et il dort.
El perro corre por la calle con los otros.
Permission is hereby granted, free of charge, to any person
All Rights Reserved. THE SOFTWARE IS PROVIDED AS IS
see www.site.example or the file readme.txt for more
then ask [email rosa (at) post.example] again
please ask [email otto (at) home.example] or wait
better ask [email lena (at) web.example] first
my password is [secret tulip42] at home
his passwd is [secret falcon88]
her passwd is [secret quartz5] for now
the password is [secret raincloud3] on this machine
a passwd is [secret copper61] on the old server
login root, password [secret dragon7]!
login guest, password [secret lantern19]
user bob, password [secret pepper55]!
log in as eva, password [secret marble204].
passwd: [secret sunflower] on the test host
passwd: [secret blackbird]
passwd: [secret riverside]
password: [secret marigold]
secret: [secret thunderstorm]
secret: [secret copperfield]
secret: [secret nightingale]
mail [email office@gateway] first
mail [email team@fileserver] today
write to [email root@mailhost] first
password: required
password: required for all users
Password: optional
password: none
password: unknown
password: hidden
password: expired
password: must have at least 10 characters
password: must contain a digit
password: should be long
password: at least 12 characters
password: see the manual
password: see below
password: enter it twice
password: please ask the owner
password: not set
password: forgotten?
Password: the word that opens the door
passwd: required
passwd: not found
login: required
token: required
token: the smallest part of a text
secret: nobody knows it
secret: it was never told
secret: the best bread needs time
the password is required here
the password is wrong
the password is too short
a password is stored as a hash
the password is changed every 30 days
the password must have 8 characters
user names and passwords are kept apart
log in, then enter the password.
enter your password, then wait
login tester, password [secret willow8]!
login owner, password [secret amber3]
with the password [secret tiger1] it opens
password [secret saturn6]
password: [secret watermelon] for the printer
password: [secret goldfinch] on the first floor
Password: [secret candlelight] for the door
Password: [secret honeycomb]
secret: [secret dragonfly]
passwd: [secret whirlwind]
passwd: [secret peppermint] works
secret = [secret raspberry]
no login, no password!
login and password are needed
"""

SHAPES = (("d", re.compile(r"[0-9]+")), ("a", re.compile(r"[^\W\d_A-Z]+")), ("A", re.compile(r"[A-Z]+")))
PLACES = (0, -1, -2, 1)
TRIM = "\"'!#$%&*.,;:<>|[]{}="


def shape(token: str) -> str:
    """``Xy-12`` as ``Aa-d``; long mixtures of letters and digits by size."""
    core = token.strip(TRIM)
    if len(core) >= 12 and core.isalnum() and re.search("[0-9]", core) and re.search("[A-Za-z]", core):
        return f"mixed{min(len(core) // 12, 3)}"
    for mark, run in SHAPES:
        core = run.sub(mark, core)
    return core[:12]


def outline(token: str) -> tuple[str, int, str, str]:
    """Shape, size, word in small letters, and a closing colon or equals sign.

    The size is the number of digits or, for a word in small letters, minus a
    third of its length.
    """
    core = token.strip(TRIM)
    end = token[-1:] if token.endswith((":", "=")) else ""
    if core.isalpha() and core.islower():
        return "a", -min(len(core) // 3, 3), core, end
    digits = sum(map(token.count, "0123456789"))
    return shape(token), min(digits, 12), "0" if digits else core.lower(), end


def traits(core: str, size: int, word: str, end: str) -> dict[int, list[str]]:
    """What a token tells about the one that many places before it: itself (0),
    the next two (-1, -2) and the one before (1)."""
    return {
        0: [f"s{core}", f"n{size}", f"t{word}"],
        -1: [f"p{core}", f"w{word}", f"e{end}"],
        -2: [f"v{word}", f"x{word}{end}"],
        1: [f"f{core}", f"u{word}"],
    }


def features(tokens: Sequence[str]) -> list[list[str]]:
    """All that is told about each token; ``""`` is past the ends."""
    told = [traits(*outline(t)) for t in ("", "", *tokens, "")]
    return [["bias", *(f for place in PLACES for f in told[i + place][place])] for i in range(2, len(tokens) + 2)]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainField:
    """Linear-chain conditional random field over sparse token features."""

    def __init__(self, sequences: list[list[list[str]]], labels: list[list[int]], n_labels: int, rounds: int = 200) -> None:
        names = sorted({f for seq in sequences for token in seq for f in token})
        self.index = defaultdict(int, {name: i + 1 for i, name in enumerate(names)})
        self.weights = np.zeros((len(names) + 1, n_labels))
        self.steps = np.zeros((n_labels, n_labels))
        ids, mask = self._pad(sequences)
        gold = np.zeros(mask.shape, np.int64)
        for i, row in enumerate(labels):
            gold[i, : len(row)] = row
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (self.weights, self.steps)]
        for t in range(1, rounds + 1):
            grads = self._gradient(ids, mask, gold)
            for p, grad, (m, v) in zip((self.weights, self.steps), grads, moments):
                grad = grad + 0.02 * p
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                p -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        self.weights[0] = 0

    def _pad(self, sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, sequences))
        ids = np.zeros((len(sequences), longest, len(sequences[0][0])), np.int64)
        mask = np.zeros((len(sequences), longest), bool)
        for i, seq in enumerate(sequences):
            ids[i, : len(seq)] = [[self.index.get(f, 0) for f in token] for token in seq]
            mask[i, : len(seq)] = True
        return ids, mask

    def _gradient(self, ids: np.ndarray, mask: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus observed feature and transition counts."""
        scores = self.weights[ids].sum(axis=2) * mask[..., None]
        n, length, k = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            step = log_sum(ahead[:, t - 1, :, None] + self.steps, 1) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = log_sum(self.steps + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(mask[:, t + 1, None], step, 0)
        total = log_sum(ahead[:, -1], 1)
        share = np.exp(ahead + back - total[:, None, None]) * mask[..., None]
        share[np.arange(n)[:, None], np.arange(length), gold] -= mask
        by_feature = np.zeros_like(self.weights)
        np.add.at(by_feature, ids, share[:, :, None, :])
        both = mask[:, 1:]
        pair = ahead[:, :-1, :, None] + self.steps + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
        by_step = (np.exp(np.where(both[..., None, None], pair, -np.inf))).sum(axis=(0, 1))
        np.subtract.at(by_step, (gold[:, :-1][both], gold[:, 1:][both]), 1)
        return by_feature / n, by_step / n

    def scores(self, block: TextBlock) -> np.ndarray:
        """Every label's score for every word of the block; what a word tells is
        looked up once for all its places."""
        starts, ends = block.words
        _, sample, which = np.unique(block.word_hashes(), return_index=True, return_inverse=True)
        data = block.data.tobytes()
        outlines = {outline(""): 0}
        seen = np.zeros(len(sample), np.int64)
        for i, (start, end) in enumerate(zip(starts[sample].tolist(), ends[sample].tolist())):
            core, size, word, sign = outline(data[start:end].decode())
            seen[i] = outlines.setdefault((core, size, word if f"t{word}" in self.index else "\0", sign), len(outlines))
        told = [traits(*o) for o in outlines]
        at = np.arange(len(starts)) + 2 * np.searchsorted(block.first_word, np.arange(len(starts)), side="right")
        words = np.zeros(len(starts) + 2 * len(block) + 2, np.int64)
        words[at] = seen[which]
        total = np.repeat(self.weights[[self.index.get("bias", 0)]], len(starts), axis=0)
        for place in PLACES:
            ids = np.array([[self.index.get(f, 0) for f in t[place]] for t in told])
            total += self.weights[ids].sum(axis=1)[words[at + place]]
        return total

    def decode(self, scores: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The best labels (Viterbi) of words with these scores in these texts.

        Where label 0 leads by more than any neighbours' labels could make up for,
        it is part of the best sequence, so only the runs between are searched.
        """
        gain = np.maximum(0, (self.steps - self.steps[:, :1]).max(axis=0)) + np.maximum(0, (self.steps - self.steps[0]).max(axis=1))
        open_ = np.flatnonzero((scores[:, :1] - scores <= gain)[:, 1:].any(axis=1))
        labels = np.zeros(len(scores), np.int64)
        if not len(open_):
            return labels
        new = np.r_[True, (np.diff(open_) > 1) | (np.diff(text[open_]) > 0)]
        first, last = open_[new], open_[np.r_[new[1:], True]]
        scores = scores.copy()
        inner = first[(first > 0) & (text[first] == text[first - 1])]
        scores[inner] += self.steps[0]
        inner = last[text[last] == np.r_[text, -1][last + 1]]
        scores[inner] += self.steps[:, 0]
        lengths = last - first + 1
        order = np.argsort(lengths, kind="stable")
        done = 0
        while done < len(order):
            longest = 2 * lengths[order[done]]
            stop = min(done + max(1, (1 << 18) // longest), np.searchsorted(lengths[order], longest, side="right"))
            part = order[done:stop]
            self._search(scores, first[part], lengths[part], labels)
            done = stop
        return labels

    def _search(self, scores: np.ndarray, first: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> None:
        """Label the runs, given by rising length."""
        best, came = scores[first], []
        for t in range(1, lengths[-1]):
            going = slice(np.searchsorted(lengths, t, side="right"), None)
            step = best[going, :, None] + self.steps
            came.append(step.argmax(axis=1).astype(np.int8))
            best[going] = step.max(axis=1) + scores[first[going] + t]
        label = best.argmax(axis=1)
        for t in range(lengths[-1] - 1, -1, -1):
            going = slice(np.searchsorted(lengths, t, side="right"), None)
            labels[first[going] + t] = label[going]
            if t:
                label[going] = came[t - 1][np.arange(len(came[t - 1])), label[going]]


@lru_cache(maxsize=1)
def trained_field(labelled: str = LABELLED) -> ChainField:
    """The field trained on lines with marked spans (under two seconds)."""
    sequences, labels = [], []
    for line in labelled.strip().splitlines():
        tokens, tags = [], []
        for kind, marked, plain in re.findall(r"\[(\w+) ([^\]]+)\]|(\S+)", line):
            parts = (marked or plain).split()
            tokens += parts
            tags += [1 + KINDS.index(kind) if kind else 0] * len(parts)
        sequences.append(features(tokens))
        labels.append(tags)
    return ChainField(sequences, labels, len(KINDS) + 1)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every match that passes its kind's check."""
    found = []
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(LOCAL_PART))
        floor = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, 0, domain.end()))
            floor = domain.end()
        at = text.find("@", floor)
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


MARKS = np.zeros(256, dtype=bool)
MARKS[list(b"0123456789@")] = True


def _learned(block: TextBlock, field: ChainField, known: dict[int, list[tuple[int, int, int]]]) -> None:
    """Add what the field finds outside the spans already known."""
    starts, ends = block.words
    if not len(starts):
        return
    text = np.searchsorted(block.first_word, np.arange(len(starts)), side="right") - 1
    labels = field.decode(field.scores(block), text)
    edges = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1]), True])
    marked = labels[edges[:-1]] > 0
    characters = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
    before: dict[int, tuple[list[int], list[int]]] = {}
    for first, last in zip(edges[:-1][marked], edges[1:][marked] - 1):
        owner = int(text[first])
        if owner not in before:
            spans = known[owner]
            before[owner] = [s for s, _, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
        head, tail = (block.data[starts[i] : ends[i]].tobytes().decode() for i in (first, last))
        at = characters[starts[[first, last]]] - characters[block.offsets[owner]]
        start, end = int(at[0]) + len(head) - len(head.lstrip(TRIM)), int(at[1]) + len(tail.rstrip(TRIM))
        heads, reach = before[owner]
        if start < end and reach[bisect_left(heads, end)] <= start:
            known[owner].append((start, int(labels[first]) - 1 + len(KINDS), end))


def _find(column: pa.Array, field: ChainField) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Each text with its spans by start; learned kinds count on from KINDS."""
    for block in blocks(column):
        known: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for i in np.flatnonzero(block.count(MARKS[block.data])):
            known[i] = pattern_spans(block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode())
        _learned(block, field, known)
        for i in range(len(block)):
            yield block.data[block.offsets[i] : block.offsets[i + 1]], sorted(known.get(i, []))


def personal_data(text: str | Column) -> Column:
    """The spans of personal data in a text, by start and kind.

    Positions count characters; ``end`` is exclusive.  ``learned`` tells the
    field's spans from the patterns'.  Null and empty texts have none.
    """
    field = trained_field()

    def find(texts: pa.Array) -> pa.Array:
        kinds = len(KINDS)
        rows = [
            [{"kind": KINDS[k % kinds], "start": s, "end": e, "learned": k >= kinds} for s, k, e in spans]
            for _, spans in _find(texts, field)
        ]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, SPAN)(text)


def masked(text: str | Column) -> Column:
    """The text with each span replaced by its kind, as in ``[email]``.

    Spans that overlap are masked as one, by the first one's kind.
    """
    field = trained_field()

    def mask(texts: pa.Array) -> pa.Array:
        result = []
        for data, spans in _find(texts, field):
            raw = data.tobytes().decode()
            parts, done = [], 0
            for start, kind, end in spans:
                if start >= done:
                    parts += [raw[done:start], f"[{KINDS[kind % len(KINDS)]}]"]
                done = max(done, end)
            result.append("".join([*parts, raw[done:]]) if spans else raw)
        return pa.array(result, pa.string())

    mask.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), F.arrow_udf(mask, "string")(text))


def mask_documents(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with personal data masked and their lengths brought up to
    date; a null text stays null."""
    docs = docs.withColumn(text, masked(text))
    return docs.withColumn(length, F.char_length(text).cast(docs.schema[length].dataType)) if length in docs.columns else docs
