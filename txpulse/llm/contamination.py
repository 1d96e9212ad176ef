"""Finds benchmark passages in a corpus with a prefix-filtered set join.

An item's windows are its runs of ten consecutive words; a shorter item is one
window.  A text that holds a window holds every word of it, so it is enough to
join on the window's rarest word in the corpus: at full containment the
necessary prefix of the words, ordered by rarity, is one word long.  Length and
position bounds then drop candidates that would reach beyond the text, and the
words themselves are compared.

The corpus is never shuffled.  The windows are broadcast in slices of bounded
size, so a large benchmark only means more passes over the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txpulse.llm.text import folded_words, text_key
from txpulse.session import ensure_checkpoint_dir

#: Characters of windows that one broadcast may hold.
SLICE_CHARS = 32 << 20


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                      window_words: int = 10) -> DataFrame:
    """Distinct ``(item, window, size)``: an item's windows as text with single
    spaces, and their number of words.  A missing item id counts as ''."""
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                        folded_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window_words))
    each = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1),
                       lambda i: F.array_join(F.slice("words", i, size), " "))
    return rows.select("item", size.alias("size"), F.explode(each).alias("window")).distinct()


def _with_rarest_word(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Add to each window its rarest word in the corpus and that word's place.

    words: one row for each word of the corpus.
    """
    places = windows.select("window", "size", F.posexplode(F.split("window", " ")).alias("place", "word"))
    vocabulary = places.select("word").distinct()
    counts = words.join(F.broadcast(vocabulary), "word").groupBy("word").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "place", "word"))
    return places.join(counts, "word", "left").groupBy("window", "size").agg(rarest.alias("rarest")).select(
        "window", "size", "rarest.place", "rarest.word")


def find_contamination(documents: DataFrame, items: DataFrame, row_id: str = "doc_id", text: str = "text",
                       window_words: int = 10, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """One row for each text that holds a benchmark window.

    Columns: ``row_id`` and ``row_key`` (see :func:`txpulse.llm.text.text_key`)
    name the row, repeated rows giving one; ``spans`` has the start and size, in
    words, of every occurrence; ``items`` the sorted ids of the items found.
    Null and empty texts, and items without words, never match.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    windows = benchmark_windows(items, window_words=window_words).checkpoint()
    chars = windows.agg(F.sum(F.length("window") + 64)).first()[0] or 0
    slices = max(1, math.ceil(chars / slice_chars))
    rows = documents.select(F.col(row_id).alias("row_id"), text_key(F.col(text)).alias("row_key"),
                            folded_words(F.col(text)).alias("words"))
    found = []
    for k in range(slices):
        part = windows.select("window", "size").where(F.pmod(F.xxhash64("window"), F.lit(slices)) == k).distinct()
        prefix = _with_rarest_word(part, rows.select(F.explode("words").alias("word")))
        prefix = prefix.select("window", "size", F.col("place").alias("window_place"), "word")
        start = F.col("place") - F.col("window_place")
        fits = (start >= 0) & (start + F.col("size") <= F.size("words"))
        same = F.when(fits, F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")), " ")
                      == F.col("window"))
        found.append(rows.select("row_id", "row_key", "words", F.posexplode("words").alias("place", "word"))
                     .join(F.broadcast(prefix), "word").where(same)
                     .select("row_id", "row_key", "window", F.struct(start.alias("start"), "size").alias("span")))
    hits = (reduce(DataFrame.unionAll, found).groupBy("row_id", "row_key")
            .agg(F.collect_set("span").alias("spans"), F.collect_set("window").alias("windows")).checkpoint())
    names = (hits.select("row_id", "row_key", F.explode("windows").alias("window"))
             .join(windows.select("window", "item"), "window")
             .groupBy("row_id", "row_key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (hits.alias("h").join(names.alias("n"), _same_row("h", "n"))
            .select("h.row_id", "h.row_key", "h.spans", "n.items"))


def _same_row(left: str, right: str) -> Column:
    return (F.col(f"{left}.row_key") == F.col(f"{right}.row_key")) & F.col(f"{left}.row_id").eqNullSafe(
        F.col(f"{right}.row_id"))


def covered_words(spans: Column) -> Column:
    """Number of words inside at least one of a text's spans."""
    places = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return F.size(F.array_distinct(places))


def drop_contaminated(documents: DataFrame, items: DataFrame, row_id: str = "doc_id", text: str = "text",
                      **settings) -> DataFrame:
    """The documents without any benchmark passage, all columns kept."""
    hits = find_contamination(documents, items, row_id, text, **settings).select("row_id", "row_key")
    here = (text_key(documents[text]) == hits["row_key"]) & documents[row_id].eqNullSafe(hits["row_id"])
    return documents.join(hits, here, "left_anti")


def contamination_report(documents: DataFrame, items: DataFrame, row_id: str = "doc_id", text: str = "text",
                         **settings) -> DataFrame:
    """Every document with its number of words, how many of them lie inside a
    benchmark window, and the items found."""
    hits = find_contamination(documents, items, row_id, text, **settings)
    rows = documents.select(F.col(row_id).alias("row_id"), text_key(F.col(text)).alias("row_key"),
                            F.size(folded_words(F.col(text))).cast("long").alias("n_words"))
    items_found = F.coalesce(F.col("h.items"), F.array().cast("array<string>"))
    return (rows.alias("d").join(hits.alias("h"), _same_row("d", "h"), "left")
            .select(F.col("d.row_id").alias(row_id), "d.n_words",
                    F.coalesce(covered_words(F.col("h.spans")), F.lit(0)).cast("long").alias("n_hit"),
                    F.size(items_found).cast("long").alias("n_items"), items_found.alias("items")))
