"""Texts as Spark columns and as numpy arrays.

Word rules of the operators, stated once:

* plain words are runs of characters other than the six ASCII white-space
  characters; their case is kept;
* folded words are runs of digits, letters a-z and any character beyond ASCII,
  after A-Z were lower-cased (no other letter changes case).

A row of a corpus is known by its id and a hash of its text, so that repeated
ids, repeated rows and null ids need no row number, which a recomputed task
could deal out differently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_FOLDED_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACES = b" \t\n\x0b\x0c\r"

BLOCK_BYTES = 1 << 20


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only.  In a text of ASCII characters that is what ``lower`` does, much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def folded_words(text: Column) -> Column:
    """The folded words of a text; an empty array for null."""
    parts = F.array_remove(F.split(fold_case(text), BETWEEN_FOLDED_WORDS), "")
    return F.coalesce(parts, F.array().cast("array<string>"))


def text_key(text: Column) -> Column:
    """Hash of a text that, beside the row's id, names the row."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class TextBlock:
    """Consecutive texts of an Arrow array as one run of UTF-8 bytes.

    ``offsets`` has the start of every text and the end of the last one.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string array into blocks of about ``block_bytes``, each of
    whole texts; a null counts as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def word_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the plain words in a block's bytes, and for each text
    the number of its first word (one more entry closes the last text)."""
    n = len(block.data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(_IS_SPACE[block.data], out=inside[1:-1])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A text's first and last characters bound its words even where no space stands between two texts.
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (xor-shift and multiply rounds)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """64-bit hashes of runs of a sequence, any run in constant time.

    A run's hash is a polynomial in an odd multiplier, taken from prefix sums
    modulo 2**64 and shifted back to the run's start, then scrambled.
    """

    def __init__(self, multiplier: int):
        self.multiplier, self.inverse = multiplier, pow(multiplier, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            tables = []
            for factor in (self.multiplier, self.inverse):
                table = np.full(max(n, 2 * len(self.powers)), factor, dtype=np.uint64)
                table[0] = 1
                tables.append(np.multiply.accumulate(table))
            self.powers, self.inverses = tables

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.powers[:len(values)], out=sums[1:])
        return scramble((sums[ends] - sums[starts]) * self.inverses[starts])
