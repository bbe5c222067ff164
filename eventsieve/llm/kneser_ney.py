"""A quality classifier: how surprising is a text to a model of trusted ones?

The model is an interpolated modified Kneser-Ney model of word pairs.  Its
counts are Spark tables that grow with the trusted text.  The log probability
of a text is a sum with one term for each of its words and one for each of its
pairs that the model knows, so that scoring is a join of words and pairs to
their terms and a sum for each document.

Two things of fixed size go to every task and keep rows out of that join: the
terms of the most frequent words and pairs, which would be its hot keys, and a
bitmap that tells most of the unknown ones.

Joins that move every pair are made in ``SHARES`` steps, each with its share of
the hashes, and the shuffle files of one step go before the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.llm.stored import Scratch, shuffles_deleted, small, stored, written
from eventsieve.llm.textbytes import TextBlock, blocks, mix
from eventsieve.sources.files import union_all

#: Stands before and after every text.
BREAK = np.uint64(1)
#: Stands before a word in the term of the word itself.
ALONE = np.uint64(0)

FREQUENT = 1 << 18
BITMAP_BITS = 1 << 27
BITMAP_ROW = 1 << 15

#: A power of two: the last bits of a hash tell its share.
SHARES = 4

#: One in so many trusted texts sets the thresholds instead of teaching the model.
HELD_OUT = 5


def pairs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, before, word)`` for every word and the end of every text that has words."""
    counts = np.diff(block.first_word)
    hashes = block.word_hashes()
    line = np.full(len(hashes) + len(block) + 1, BREAK)
    line[np.arange(len(hashes)) + np.repeat(np.arange(1, len(block) + 1), counts)] = hashes
    text = np.repeat(np.arange(len(block)), counts + 1)
    filled = counts[text] > 0
    return text[filled], line[:-1][filled], line[1:][filled]


def _in_share(column: str, share: int) -> Column:
    return F.col(column).bitwiseAND(F.lit(SHARES - 1)) == share


def _pair_code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for both, as :func:`_pair_column` makes it."""
    return before ^ (word << np.uint64(1)) ^ (word >> np.uint64(63))


def _pair_column(before: Column) -> Column:
    return before.bitwiseXOR(F.shiftleft("word", 1)).bitwiseXOR(F.shiftrightunsigned("word", 63)).alias("code")


def _tallied(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of the keys first stands, and how often it occurs."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.r_[starts, len(order)])


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            _, before, word = pairs(block)
            at, n = _tallied(before, word)
            columns = [before[at].view(np.int64), word[at].view(np.int64), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["before", "word", "n"])


def _discount(counts: DataFrame) -> Column:
    """What is taken off each count ``n``, by how many counts are 1, 2, 3 and 4."""
    one, two, three, four = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    base = one / max(1, one + 2 * two)
    off = [k - (k + 1) * base * more / max(1, these) for k, these, more in ((1, one, two), (2, two, three), (3, three, four))]
    # Few texts can give discounts out of bounds.
    first, second, others = (max(0.1, min(k - 0.05, value)) for k, value in enumerate(off, 1))
    return F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(others)


def train(texts: DataFrame, text: str = "text") -> tuple[DataFrame, float]:
    """The model: ``(code, n, term)``, and the log probability of an unknown word.

    A text's log probability is that of unknown words throughout, plus the terms
    of its words (their code is that of a pair with ``ALONE``) and of its pairs.
    Without texts the model is empty.
    """
    with Scratch(texts.sparkSession) as scratch:
        return _train(texts.select(text), scratch)


def _train(texts: DataFrame, scratch: Scratch) -> tuple[DataFrame, float]:
    counted = texts.mapInArrow(count_pairs, "before long, word long, n long")
    known = scratch.written(counted.groupBy("before", "word").agg(F.sum("n").alias("n")))
    off = _discount(known)
    # A word's own probability counts the different words it follows.
    follows = scratch.written(known.groupBy("word").agg(F.count("*").alias("n")))
    follows_off = _discount(follows)
    total, kinds, free = follows.agg(F.sum("n"), F.count("*"), F.sum(follows_off)).first()
    unknown = (free or 1.0) / (total or 1) / (kinds + 1)
    chance = (F.col("n") - follows_off) / float(total or 1) + unknown
    contexts = known.groupBy(F.col("before").alias("word")).agg(F.sum("n").alias("total"), F.sum(off).alias("free"))
    words = scratch.written(follows.select("word", chance.alias("chance")).join(contexts, "word"))
    left, right = small(words.select(F.col("word").alias("before"), F.col("free"))), small(words.select("word", "chance"))
    above = known.select("before", "word", "n", (F.col("n") - off).alias("kept"))
    term = F.log1p(F.col("kept") / F.col("free") / F.col("chance")).cast("float").alias("term")

    def of_pairs(share: int) -> DataFrame:
        odds = above.filter(_in_share("before", share)).join(left, "before").join(right, "word")
        return written(odds.select(_pair_column(F.col("before")), "n", term))

    own = F.log(F.col("chance") * F.col("free") / F.col("total") / unknown).cast("float").alias("term")
    of_words = words.select(_pair_column(F.lit(int(ALONE)).cast("long")), F.col("total").alias("n"), own)
    return union_all([written(of_words), *map(of_pairs, range(SHARES))]), float(np.log(unknown))


def _bitmap(model: DataFrame) -> np.ndarray:
    """One bit for each value of a code's last bits, set if the model has such a code."""
    slot = F.col("code").bitwiseAND(F.lit(BITMAP_BITS - 1))
    rows = model.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / BITMAP_ROW).alias("row"))
    bits = np.zeros((BITMAP_BITS // BITMAP_ROW, BITMAP_ROW // 8), np.uint8)
    for row in rows.agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_ROW).alias("bits")).collect():
        bits[row.row] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _at_hand(model: DataFrame) -> Broadcast:
    """What every task has: codes and terms of the most frequent entries, and the bitmap."""
    with shuffles_deleted(model.sparkSession):
        top = model.orderBy(F.desc("n")).limit(FREQUENT).toArrow()
        bitmap = _bitmap(model)
    codes = top["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    # The last code keeps every search inside the table.
    codes, terms = np.r_[codes[order], ~np.uint64(0)], np.r_[top["term"].to_numpy()[order], np.float32(0)]
    return model.sparkSession.sparkContext.broadcast((codes, terms, bitmap))


def _scorer(at_hand: Broadcast, unknown: float, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of ``(doc_id, lang, text)`` to what is known of each text at once, and
    the words and pairs that are left to look up, for one share of the hashes."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, terms, bitmap = at_hand.value
        for batch in batches:
            first = 0
            for block in blocks(batch.column("text")):
                text, before, word = pairs(block)
                of_pair, of_word = _pair_code(before, word), _pair_code(ALONE, word)
                pair_here, word_here = (code & np.uint64(SHARES - 1) == share for code in (of_pair, of_word))
                # Every word counts once, in the share of its own term.
                n = np.bincount(text[word_here], minlength=len(block))
                text, code = np.r_[text[pair_here], text[word_here]], np.r_[of_pair[pair_here], of_word[word_here]]
                at = np.searchsorted(codes, code)
                found = codes[at] == code
                logs = np.bincount(text[found], terms[at[found]], len(block)) + n * unknown
                slot = code & np.uint64(BITMAP_BITS - 1)
                left = np.flatnonzero(~found & (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool))
                once, times = _tallied(text[left], code[left])
                left = left[once]
                # A text's own row looks for no pair (it counts none); its key spreads these rows.
                spread = mix(np.arange(first, first + len(block), dtype=np.uint64) + block.offsets[1:].astype(np.uint64))
                owner = pa.array(first + np.r_[np.arange(len(block)), text[left]])
                own = np.arange(len(owner)) < len(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(owner),
                        pa.concat_arrays([batch.column("lang").slice(first, len(block)), pa.nulls(len(left), batch.column("lang").type)]),
                        pa.array(np.r_[spread, code[left]].view(np.int64)),
                        pa.array(np.r_[np.zeros(len(block), np.int32), times.astype(np.int32)]),
                        pa.array(np.r_[logs, np.zeros(len(left))], mask=~own),
                        pa.array(np.r_[n, np.zeros(len(left), np.int64)], mask=~own),
                    ],
                    names=["doc_id", "lang", "code", "times", "logs", "n"],
                )
                first += len(block)

    return look_up


def perplexities(docs: DataFrame, model: DataFrame, unknown: float) -> DataFrame:
    """``(doc_id, lang, perplexity)``, per word; null for texts without words.

    Rows that share a doc_id, or have none, count as one document.
    """
    schema = T.StructType([docs.schema["doc_id"], docs.schema["lang"]])
    for name, dtype in (("code", "long"), ("times", "integer"), ("logs", "double"), ("n", "long")):
        schema = schema.add(name, dtype)
    at_hand = _at_hand(model)
    logs = F.coalesce("logs", F.col("times") * F.col("term"), F.lit(0.0))

    def summed(terms: DataFrame, logs: Column) -> DataFrame:
        return terms.groupBy("doc_id").agg(F.min("lang").alias("lang"), F.sum(logs).alias("logs"), F.sum("n").alias("n"))

    def of_share(share: int) -> DataFrame:
        parts = docs.select("doc_id", "lang", "text").mapInArrow(_scorer(at_hand, unknown, share), schema)
        terms = model.filter(_in_share("code", share)).select("code", "term")
        return written(summed(parts.join(terms, "code", "left"), logs))

    sums = summed(union_all(map(of_share, range(SHARES))), F.col("logs"))
    at_hand.destroy()
    return sums.select("doc_id", "lang", F.when(F.col("n") > 0, F.exp(-F.col("logs") / F.col("n"))).alias("perplexity"))


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """``(doc_id, lang, perplexity, threshold, kept)`` for every document.

    ``trusted`` holds the ids of the documents to learn from.  One in
    ``HELD_OUT`` of them is kept out of the model, as texts that it has learned
    would surprise it too little.  A language's threshold is ``slack`` times the
    perplexity that ``quantile`` of these texts stay under; a language without
    such texts, or null, takes that of all.  Texts without words are not kept,
    and nothing is if no text is trusted.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0).alias("held_out")
    ids = stored(trusted.select("doc_id").na.drop().distinct().select("doc_id", held_out))
    if ids.filter("held_out").isEmpty():
        ids = ids.withColumn("held_out", F.lit(True))
        learned = small(ids)
    else:
        learned = small(ids.filter("NOT held_out"))
    scored = written(perplexities(docs, *train(docs.join(learned, "doc_id", "left_semi"))))
    known = scored.join(small(ids.filter("held_out")), "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000) * slack
    overall = F.lit(known.agg(limit).first()[0]).cast("double")
    limits = stored(known.filter("lang IS NOT NULL").groupBy("lang").agg(limit.alias("threshold")))
    threshold = F.coalesce("threshold", overall)
    return scored.join(small(limits), "lang", "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept")
    )
