"""Quality rules on what a text repeats within itself.

A suffix array over the words of each text brings equal passages together;
the lengths that neighbours share (their longest common prefixes) are the
repeated passages.  A text fails when these cover too much of it, or when one
of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.textbytes import BYTE_CODES, TextBlock, blocks, running_hash, span_hash

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "covered_words": pa.int64(),
    "longest_repeat": pa.int64(),
}
SCHEMA = ", ".join(f"{name} long" for name in FIELDS)


def suffix_array(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions sorted by the suffix that starts there and stops at ``ends``.

    Prefix doubling: each round sorts by twice as many symbols, and only the
    suffixes that are still tied.
    """
    order = np.argsort(symbols, kind="stable")
    keys, slots, rank = symbols[order], np.arange(len(symbols)), np.empty(len(symbols), np.int64)
    width = 1
    while len(slots):
        new = np.r_[True, keys[1:] != keys[:-1]]
        group = np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        rank[order[slots]] = slots[heads][group]
        slots = slots[(np.diff(np.r_[heads, len(slots)]) > 1)[group]]
        at = order[slots]
        follow = at + width
        inside = follow < ends[at]
        second = np.where(inside, rank[np.where(inside, follow, 0)] + 1, 0)
        keys = rank[at] * (len(symbols) + 1) + second
        sort = np.argsort(keys, kind="stable")
        keys, order[slots] = keys[sort], at[sort]
        width *= 2
    return order


def common_prefixes(codes: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share, by bisection on hashes."""
    running = running_hash(codes)
    low, high = np.zeros(len(a), np.int64), np.minimum(ends[a] - a, ends[b] - b)
    todo = np.flatnonzero(codes[a] == codes[b])
    high[codes[a] != codes[b]] = 0
    while len(todo := todo[low[todo] < high[todo]]):
        half = (low[todo] + high[todo] + 1) // 2
        same = span_hash(running, a[todo], a[todo] + half) == span_hash(running, b[todo], b[todo] + half)
        low[todo] = np.where(same, half, low[todo])
        high[todo] = np.where(same, high[todo], half - 1)
    return low


def covered(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words inside the union of spans ``[i, i + lengths[i])``."""
    reach = np.maximum.accumulate(np.where(lengths > 0, np.arange(len(lengths)) + lengths, 0))
    total = np.r_[0, np.cumsum(reach > np.arange(len(lengths)))]
    return np.diff(total[starts])


def repeated_lines(block: TextBlock) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.concatenate([block.offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(block)), np.searchsorted(block.offsets, breaks, side="right") - 1])
    sort = np.lexsort((starts, text))
    starts, text = starts[sort], text[sort]
    ends = np.where(np.r_[text[1:] == text[:-1], False], np.r_[starts[1:] - 1, 0], block.offsets[text + 1])
    words = np.searchsorted(block.words[0], ends) > np.searchsorted(block.words[0], starts)
    starts, ends, text = starts[words], ends[words], text[words]
    hashes = span_hash(running_hash(BYTE_CODES[block.data]), starts, ends)
    sort = np.lexsort((hashes, text))
    same = (hashes[sort][1:] == hashes[sort][:-1]) & (text[sort][1:] == text[sort][:-1])
    return np.bincount(text[sort][1:][same], minlength=len(block))


def measure_block(block: TextBlock, min_repeat: int) -> list[np.ndarray]:
    starts = block.first_word
    n_words = np.diff(starts)
    codes = block.word_hashes()
    text = np.repeat(np.arange(len(block)), n_words)
    ends = np.repeat(starts[1:], n_words)
    _, word = np.unique(codes, return_inverse=True)
    order = suffix_array(text * len(codes) + word, ends)
    shared = np.zeros(len(order) + 1, np.int64)
    near = np.flatnonzero(text[order[1:]] == text[order[:-1]])
    shared[near + 1] = common_prefixes(codes, ends, order[near], order[near + 1])
    longest = np.zeros(len(order), np.int64)
    longest[order] = np.maximum(shared[:-1], shared[1:])
    repeats = np.where(longest >= min_repeat, longest, 0)
    most = np.zeros(len(block), np.int64)
    np.maximum.at(most, text[repeats > 0], repeats[repeats > 0])
    return [
        n_words,
        block.count(block.in_word & ((block.data & 0xC0) != 0x80)),
        block.count(SYMBOLS[block.data]),
        repeated_lines(block),
        covered(np.where(longest >= 3, 3, 0), starts),
        covered(repeats, starts),
        most,
    ]


def repetition(text: str | Column, min_repeat: int = 8) -> Column:
    """A struct of the text's size and what it repeats.

    ``n_repeat_words`` counts words in three-word windows that occur twice or
    more; ``covered_words`` and ``longest_repeat`` look at repeated passages of
    ``min_repeat`` words and more.  Null and empty texts measure 0 throughout.
    """

    def measure(texts: pa.Array) -> pa.Array:
        parts = [measure_block(block, min_repeat) for block in blocks(texts)]
        columns = [np.concatenate(column) if parts else np.empty(0) for column in zip(*parts)]
        columns = columns or [np.empty(0)] * len(FIELDS)
        return pa.StructArray.from_arrays(
            [pa.array(c.astype(np.int64)) for c in columns], fields=[pa.field(*f) for f in FIELDS.items()]
        )

    measure.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, SCHEMA)(text)


def base_failed(m: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly three-word windows that it has more than once."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])


def passes(m: Column, max_covered: float = 0.3, max_longest: int = 200) -> Column:
    """Whether a measured text is long enough and free of heavy repetition."""
    return (
        ~base_failed(m)
        & (m["covered_words"] <= max_covered * m["n_words"])
        & (m["longest_repeat"] <= max_longest)
    )


def quality_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    Rows stay as they are, repeated and null keys included.
    """
    m = F.col("m")
    return docs.select(F.col(key), repetition(text).alias("m")).select(
        key, "m.*", base_failed(m).alias("base_failed"), passes(m).alias("kept")
    )


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return docs.filter(passes(repetition(text)))
