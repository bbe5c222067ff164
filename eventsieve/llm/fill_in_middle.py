"""Fill-in-the-middle texts: the middle of a text is moved behind its end.

A model trained on them learns to write what belongs between two given parts.
Three sentinels mark the parts, so the text can be rebuilt exactly from the
arranged one and its form:

* ``plain``: the text as it is;
* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.

Both arrangements differ from the marked text by one exchange of neighbouring
blocks, which is done in place: reverse either block, then both together.

A null text reads as an empty one.  An empty text and one that holds a sentinel
stay plain.  Rows with the same key draw the same cuts; null keys are one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsieve.llm.byte_bpe import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Of a hundred texts, how many are cut, and how many of those begin with their suffix.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True

ARRANGED = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbours ``[start, middle)`` and ``[middle, end)`` in place.

    Called again with the length of the first block where the second one was,
    it undoes itself.
    """
    data = np.frombuffer(buffer, np.uint8)
    for first, last in ((start, middle), (middle, end), (start, end)):
        data[first:last] = data[first:last][::-1]


def cut_places(text: bytes) -> np.ndarray:
    """Where a text may be cut, in bytes: before each run of letters A-Z and a-z,
    before each other character, and at the end."""
    data = np.frombuffer(text, np.uint8)
    starts, letter = (data & 0xC0) != 0x80, LETTER[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(starts), len(data))


def characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def arrange(text: bytes, first: int, last: int, suffix_first: bool) -> bytes:
    """The text cut at two byte positions, its middle moved to the end."""
    buffer = bytearray(text)
    buffer[last:last] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    suffix = last + len(PREFIX) + len(MIDDLE)
    exchange(buffer, 0 if suffix_first else first + len(PREFIX), suffix, len(buffer))
    return bytes(buffer)


def rebuild(output: bytes, form: str) -> bytes:
    """The text that was arranged."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, middle = (0, buffer.index(PREFIX)) if form == "spm" else (buffer.index(SUFFIX), buffer.index(MIDDLE))
    exchange(buffer, start, middle, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def draw(text: bytes, digest: str) -> tuple:
    """One row of :data:`ARRANGED`, by the first 32 digits of a digest."""
    places = cut_places(text)
    n = len(places) - 1
    one, two, cut, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not n or cut % 100 >= CUT_PERCENT or any(sentinel in text for sentinel in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, last = (int(places[i]) for i in sorted((one % (n + 1), two % (n + 1))))
    suffix_first = order % 100 < SUFFIX_FIRST_PERCENT
    output = arrange(text, first, last, suffix_first)
    return n, "spm" if suffix_first else "psm", characters(text[:first]), characters(text[first:last]), output


def _binary(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def _text(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def arranged(text: str | Column, key: str | Column, seed: int = 1) -> Column:
    """A struct of ``n``, the number of places to cut before, ``form``, the lengths
    of prefix and middle in characters (null for plain), and ``output``."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, digests in batches:
            for part, drawn in zip(slices([texts]), slices([digests])):
                rows = list(zip(*map(draw, _binary(part), drawn.to_pylist())))
                fields = [pa.array(column, field.type) for column, field in zip(rows[:4], ARRANGED)]
                yield pa.StructArray.from_arrays([*fields, _text(rows[4])], fields=list(ARRANGED))

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    key = F.col(key) if isinstance(key, str) else key
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    returns = "n long, form string, prefix_chars long, middle_chars long, output string"
    return F.arrow_udf(run, returns)(text, digest)


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that ``output`` was made from."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            for part, names in zip(slices([outputs]), slices([forms])):
                yield _text(list(map(rebuild, _binary(part), names.to_pylist())))

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(output, form)
