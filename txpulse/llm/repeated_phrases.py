"""Removes long passages that repeat across documents, keeping the first copy.

A passage is ``window`` consecutive words.  Phrases of ``phrase`` words are
picked from every text by their content: of all phrases in a window the one
with the smallest hash, so equal windows pick equal phrases.  Phrases picked in
two or more documents are confirmed as recurring.

Documents are then streamed, block by block, through an Aho-Corasick automaton
of the recurring phrases that its documents hold.  Each place found marks the
windows around it, and windows are compared by 96-bit hashes over all
documents: a window that also starts in a document with a smaller id goes.

A block settles repeats among its own documents first and reports each distinct
window once, so a passage found in a large part of the corpus gives a few rows
for each block, not one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse.llm.text import RunHasher, text_blocks, text_key, word_spans

_WORDS = RunHasher(0xD6E8FEB86659FD93)
_RUNS = RunHasher(0xA0761D6478BD642F), RunHasher(0xE7037ED1A0B428DB)


def _text_of(first: np.ndarray) -> np.ndarray:
    """For each word the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - (size - span)], values[size - span:]) if size > span else values


def picked_phrases(hashes: np.ndarray, first: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in words) and hashes of the phrases picked from a block's texts."""
    n, fits = len(hashes), window - phrase + 1
    if n < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.arange(n - phrase + 1)
    marks = _RUNS[0].runs(hashes, at, at + phrase)
    text_of = _text_of(first)
    least = _sliding(marks, fits, np.minimum)
    # Windows that reach into the next text pick nothing.
    least[text_of[:n - window + 1] != text_of[window - 1:]] = 0
    edge = np.zeros(fits - 1, dtype=np.uint64)
    highest = _sliding(np.concatenate([edge, least, edge]), fits, np.maximum)
    places = np.flatnonzero((highest == marks) & (marks > 0))
    return places, marks[places]


def _phrase_column(text: Column, window: int, phrase: int) -> Column:
    @F.arrow_udf("array<struct<phrase:long,place:int>>")
    def phrases(texts: pa.Array) -> pa.Array:
        sizes, marks, places = [np.zeros(1, dtype=np.int64)], [], []
        for block in text_blocks(texts):
            starts, ends, first = word_spans(block)
            at, found = picked_phrases(_WORDS.runs(block.data, starts, ends), first, window, phrase)
            text_of = np.searchsorted(first, at, side="right") - 1
            sizes.append(np.bincount(text_of, minlength=len(block)))
            marks.append(found.view(np.int64))
            places.append((at - first[text_of]).astype(np.int32))
        rows = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(x) if x else [], t) for x, t in ((marks, pa.int64()), (places, pa.int32()))],
            ["phrase", "place"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), rows)

    return phrases(text)


def _locate(joined: list[bytes], starts: list[np.ndarray], wanted: list[np.ndarray], phrase: int) -> list[np.ndarray]:
    """For each text, the places of all phrases that any text of the block asks for.

    joined: words with single spaces, and one space before and after; starts:
    where each word begins in it; wanted: places of recurring phrases."""
    automaton = ahocorasick.Automaton()
    for text, begins, places in zip(joined, starts, wanted):
        for p in places:
            end = begins[p + phrase] if p + phrase < len(begins) else len(text)
            words = text[begins[p] - 1:end].decode("latin-1")
            automaton.add_word(words, len(words))
    if not len(automaton):
        return [np.zeros(0, dtype=np.int64)] * len(joined)
    automaton.make_automaton()
    return [np.searchsorted(begins, np.array([end - size + 2 for end, size in automaton.iter(text.decode("latin-1"))],
                                             dtype=np.int64))
            for text, begins in zip(joined, starts)]


def _window_rows(ids: np.ndarray, keys: np.ndarray, block, wanted: list[np.ndarray], window: int,
                 phrase: int) -> dict[str, np.ndarray]:
    """Windows of a block that may start in another document.

    ``known`` rows are runs of windows that start in a smaller document of the
    block; the others are one window each, still to be compared with all blocks,
    and leave out their end.
    """
    starts, ends, first = word_spans(block)
    sizes = ends - starts
    joined = [b" " + b" ".join(block.text(i).split()) + b" " for i in range(len(block))]
    begins = [1 + np.cumsum(s + 1) - (s + 1) for s in np.split(sizes, first[1:-1])]
    found = _locate(joined, begins, wanted, phrase)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    for i, places in enumerate(found):
        low = np.maximum(places - (window - phrase), 0) + first[i]
        high = np.minimum(places + first[i], first[i + 1] - window) + 1
        use = high > low
        np.add.at(change, low[use], 1)
        np.add.at(change, high[use], -1)
    at = np.flatnonzero(np.cumsum(change)[:-1] > 0)
    hashes = _WORDS.runs(block.data, starts, ends)
    one, two = (hasher.runs(hashes, at, at + window) for hasher in _RUNS)
    text_of = np.searchsorted(first, at, side="right") - 1
    owner = ids[text_of]
    order = np.lexsort((owner, two, one))
    new = np.ones(len(at), dtype=bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    least = np.empty(len(at), dtype=np.int64)
    least[order] = owner[order][np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] if len(at) else owner
    known = least < owner
    gone, left = np.flatnonzero(known), np.flatnonzero(~known)
    # Consecutive windows of one text that go are one run.
    heads = np.ones(len(gone), dtype=bool)
    heads[1:] = (np.diff(at[gone]) > 1) | (np.diff(text_of[gone]) != 0)
    tails = np.append(heads[1:], True) if len(gone) else heads
    rows, last = np.concatenate([gone[heads], left]), np.concatenate([gone[tails], left])
    is_known = np.arange(len(rows)) < heads.sum()
    return {"row_id": owner[rows], "row_key": keys[text_of[rows]], "one": one[rows].view(np.int64),
            "two": (two[rows] >> np.uint64(32)).astype(np.uint32).view(np.int32), "start": (at[rows] - first[text_of[rows]]).astype(np.int32),
            "end": np.where(is_known, at[last] - first[text_of[last]] + window, 0).astype(np.int32), "known": is_known}


_ROWS = "row_id long, row_key long, one long, two int, start int, end int, known boolean"


def repeated_spans(rows: DataFrame, window: int = 50, phrase: int = 16, block_bytes: int = 4 << 20) -> DataFrame:
    """Spans of words, ``(row_id, row_key, spans)``, covered by windows that also start in a
    document with a smaller id.

    rows: ``row_id`` (long), ``row_key`` and ``text``.  Rows with a null id own nothing and keep everything.
    """
    picks = rows.where(F.col("row_id").isNotNull()).select(
        "row_id", "row_key", F.inline(_phrase_column(F.col("text"), window, phrase)))
    recurring = picks.groupBy("phrase").agg(F.min("row_id").alias("least"), F.max("row_id").alias("most")).where(
        "least < most").select("phrase")
    places = picks.join(recurring, "phrase").groupBy("row_id", "row_key").agg(F.collect_set("place").alias("places"))
    located = rows.join(places, ["row_id", "row_key"], "left")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("row_id").is_valid())
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row_id", "row_key"))
            for block in text_blocks(batch.column("text"), block_bytes):
                here = slice(block.first, block.first + len(block))
                wanted = [np.asarray(p.as_py() or [], dtype=np.int64) for p in batch.column("places")[here]]
                found = _window_rows(ids[here], keys[here], block, wanted, window, phrase)
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in found.items()})

    windows = located.select("row_id", "row_key", "text", "places").mapInArrow(stream, _ROWS)
    owner = F.min(F.when(~F.col("known"), F.col("row_id"))).over(Window.partitionBy("one", "two"))
    gone = windows.withColumn("owner", owner).where(F.col("known") | (F.col("owner") < F.col("row_id")))
    end = F.when(F.col("known"), F.col("end")).otherwise(F.col("start") + window).alias("end")
    return gone.groupBy("row_id", "row_key").agg(F.collect_set(F.struct("start", end)).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, gone):
            words = (text.as_py() or "").encode().split()
            kept, found = words, found.as_py()
            if found:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, [s["start"] for s in found], 1)
                np.add.at(change, [s["end"] for s in found], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n, removed, kept_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept_text, pa.string())], ["n_words", "n_removed", "kept_text"])

    return cut(text, spans)


def remove_repeated_passages(documents: DataFrame, row_id: str = "doc_id", text: str = "text", window: int = 50,
                             phrase: int = 16) -> DataFrame:
    """Every document's id with ``n_words``, ``n_removed`` and ``kept_text``, the
    words left with single spaces between them; null and empty texts have none.

    Ids must be whole numbers.  Repeated rows, and rows of one id, don't remove each other's passages.
    """
    rows = documents.select(F.col(row_id).cast("long").alias("row_id"), text_key(F.col(text)).alias("row_key"),
                            F.col(text).alias("text"))
    spans = repeated_spans(rows, window, phrase)
    out = rows.join(spans, ["row_id", "row_key"], "left").withColumn("__cut", _without(F.col("text"), F.col("spans")))
    return out.select(F.col("row_id").alias(row_id), "__cut.*")
