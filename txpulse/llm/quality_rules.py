"""Quality rules: simple counts, and a likelihood ratio against trusted texts.

Two multinomials over hashed byte n-grams are counted, one on texts known to be
good and one on the whole corpus.  A text's score is the mean of
``log(trusted / corpus)`` over its n-grams; texts whose n-grams are rare among
trusted ones fall below the threshold.  Both counts cover every row; what
reaches the driver is one number for each hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txpulse.llm.text import RunHasher, TextBlock, text_blocks, word_spans

#: Hash buckets of the n-gram counts.
BUCKETS = 1 << 16
NGRAM = 4

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_WORD_HASH, _RUN_HASH = RunHasher(0xD6E8FEB86659FD93), RunHasher(0xA0761D6478BD642F)


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte, as far as whole n-grams go."""
    if len(data) < NGRAM:
        return np.zeros(0, dtype=np.intp)
    n = len(data) - NGRAM + 1
    packed = np.zeros(n, dtype=np.uint32)
    for k in range(NGRAM):
        packed |= data[k:k + n].astype(np.uint32) << np.uint32(8 * k)
    return ((packed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.intp)


def _inside(block: TextBlock) -> np.ndarray:
    """For each n-gram of the block, whether it lies within one text."""
    n = max(0, len(block.data) - NGRAM + 1)
    inside = np.ones(n, dtype=bool)
    for k in range(1, NGRAM):
        cuts = block.offsets[1:-1] - k
        inside[cuts[(cuts >= 0) & (cuts < n)]] = False
    return inside


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """N-gram counts by bucket over the column ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(ngram_buckets(block.data)[_inside(block)], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """``log(trusted share / corpus share)`` of every bucket, with one count added
    to each bucket on both sides; all 0 where there is no trusted text."""
    if not trusted.sum():
        return np.zeros(BUCKETS, dtype=np.float32)
    t, c = trusted + 1.0, corpus + 1.0
    return np.log(t / t.sum() * (c.sum() / c)).astype(np.float32)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the runs of values between consecutive starts."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return totals[starts[1:]] - totals[starts[:-1]]


def repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = 3) -> np.ndarray:
    """For each text, its words inside a ``size``-word window that occurs at least twice in it.

    hashes: one for each word; first: each text's first word, and the end."""
    n = len(hashes)
    counts = np.zeros(len(first) - 1)
    if n < size:
        return counts
    at = np.arange(n - size + 1)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = at[text_of[at] == text_of[at + size - 1]]
    runs = _RUN_HASH.runs(hashes, at, at + size) ^ (text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, back, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = at[times[back] > 1]
    marked = np.zeros(n, dtype=bool)
    for k in range(size):
        marked[again + k] = True
    return _sums(marked, first)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_values(text: Column, ratios: np.ndarray) -> Column:
    """Struct of a text's counts and its length-normalised log ratio.

    ``n_words`` and ``word_chars`` (words and the characters in them),
    ``n_symbols`` (characters ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words inside three-word
    windows that occur more than once) and ``log_ratio``; all 0 for null.
    """

    @F.arrow_udf("struct<" + ",".join(f"{c}:long" for c in _COLUMNS) + ",log_ratio:double>")
    def values(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            starts, ends, first = word_spans(block)
            characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            hashes = _WORD_HASH.runs(block.data, starts, ends)
            inside, buckets = _inside(block), ngram_buckets(block.data)
            weights = np.zeros(len(block.data))
            weights[:len(buckets)] = np.where(inside, ratios[buckets], 0)
            grams = np.maximum(np.diff(block.offsets) - NGRAM + 1, 1)
            lines = [_repeated_lines(block.text(i)) for i in range(len(block))]
            parts.append(np.stack([np.diff(first), _sums(characters[ends] - characters[starts], first),
                                   _sums(_SYMBOLS[block.data], block.offsets), lines,
                                   repeated_words(hashes, first), _sums(weights, block.offsets) / grams]))
        table = np.concatenate(parts, axis=1) if parts else np.zeros((len(_COLUMNS) + 1, 0))
        columns = [pa.array(row.astype(np.int64)) for row in table[:-1]] + [pa.array(np.round(table[-1], 6))]
        return pa.StructArray.from_arrays(columns, [*_COLUMNS, "log_ratio"])

    return values(text)


def apply_quality_rules(documents: DataFrame, trusted: DataFrame, text: str = "text", into: str = "rules",
                        threshold: float = -0.5) -> DataFrame:
    """Add the struct column ``into`` with :func:`rule_values` and two verdicts.

    ``base_failed``: under 50 words, or over half of the words in repeated
    windows.  ``kept``: neither that nor a log ratio below ``threshold``.

    trusted: a DataFrame whose column ``text`` has texts known to be good.
    """
    ratios = log_ratios(count_ngrams(trusted), count_ngrams(documents.select(F.col(text).alias("text"))))
    out = documents.withColumn(into, rule_values(F.col(text), ratios))
    value = F.col(into)
    failed = (value["n_words"] < 50) | (100 * value["n_repeat_words"] > 50 * value["n_words"])
    return out.withColumn(into, value.withField("base_failed", failed).withField(
        "kept", ~failed & (value["log_ratio"] >= threshold)))
