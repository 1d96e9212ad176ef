"""Groups near-duplicate texts by SimHash with an index of fingerprint bytes.

A fingerprint has eight bytes.  Two fingerprints that differ in at most three
bits share at least five of them, each at its own position.  The inverted index
lists fingerprints by the values of several positions together, chosen so that
any five shared positions contain one of the chosen sets (single bytes would
make posting lists of 1/256 of the corpus).  For every pair met in a list the
shared bytes are counted, pairs below the guaranteed minimum are dropped, and
the differing bits of the others are counted.

Equal fingerprints are folded to one before the index is built, so a large
group of copies costs no more than one text.  A list that stays long is not
paired up: its fingerprints meet at common neighbours instead, which links the
same groups in a number of rows proportional to the list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txpulse.llm.text import text_key
from txpulse.session import ensure_checkpoint_dir

POSITIONS = 8
#: Distinct fingerprints from which the index uses five positions at a time instead of three.
WIDE_FROM = 50_000_000


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42, step: int = 1 << 18) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased; words lie between ASCII white space; shingles count as
    often as they occur; a shorter text is one shingle, a text without words 0.
    A bit is 1 if more than half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    firsts, lasts = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for a in range(0, len(firsts), step):
        hashes = np.array([digest(joined[s:e], seed) for s, e in zip(firsts[a:a + step], lasts[a:a + step])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(firsts), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint of each text; null counts as a text without words."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint((t.as_py() or "").encode(), shingle_words, seed) for t in texts], pa.int64())

    return prints(text)


def position_sets(shared: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` (two or more) positions such that any ``shared`` positions contain one.

    The positions are dealt into as many groups as still leave one group with
    ``size`` of the shared ones.
    """
    groups = (shared - 1) // (size - 1)
    parts = [range(POSITIONS)[g::groups] for g in range(groups)]
    return [c for part in parts for c in combinations(part, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _with_bits(width: int, most: int) -> list[int]:
    """All 64-bit masks with at most ``most`` of their lowest ``width`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(width), n)]
    return [_signed(m) for m in masks]


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, set_size: int = 3, long_list: int = 2000) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints, enough to connect all that
    are within ``max_bits`` of each other, and none between others.

    prints: distinct values in the column ``print``.
    """
    shared = POSITIONS - max_bits
    sets = position_sets(shared, set_size)
    masks = [sum(255 << 8 * p for p in chosen) for chosen in sets]
    keys = [F.struct(F.lit(i).alias("set"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bytes"))
            for i, m in enumerate(masks)]
    postings = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.set", "key.bytes")
    sizes = postings.groupBy("set", "bytes").count().where("count > 1")
    short = postings.join(sizes.where(F.col("count") <= long_list).select("set", "bytes"), ["set", "bytes"])
    pair = short.withColumnRenamed("print", "a").join(short.withColumnRenamed("print", "b"), ["set", "bytes"])
    same_bytes = sum(((_byte(F.col("a"), p) == _byte(F.col("b"), p)).cast("int") for p in range(POSITIONS)), F.lit(0))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = pair.where(F.col("a") < F.col("b")).where(same_bytes >= shared).where(near).select("a", "b")

    # Long lists: two prints within max_bits have a common neighbour that one of them
    # reaches with half of the bits (rounded down) and the other with the rest.
    long = postings.join(sizes.where(F.col("count") > long_list).select("set", "bytes"), ["set", "bytes"])
    reach = max_bits - max_bits // 2
    around = F.array(*[F.lit(m) for m in _with_bits(64, reach)])
    spots = long.select("print").distinct().select("print", F.explode(around).alias("mask")).select(
        "print", F.col("print").bitwiseXOR(F.col("mask")).alias("spot"), F.bit_count("mask").alias("bits"))
    centres = spots.where(F.col("bits") <= max_bits // 2).groupBy("spot").agg(F.min("print").alias("a"))
    met = spots.join(centres, "spot").where(F.col("a") != F.col("print")).select("a", F.col("print").alias("b"))
    return pairs.unionAll(met).distinct()


def connected_groups(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the
    smallest node that can be reached.

    In each round every node takes the smallest root among its own and its
    neighbours', then the root of that root, so chains shorten by half.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")).checkpoint()
    for _ in range(max_rounds):
        offers = both.join(roots, both["b"] == roots["node"]).select(F.col("a").alias("node"), "root")
        best = roots.unionAll(offers).groupBy("node").agg(F.min("root").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = best.join(jump, "root", "left").select("node", F.least("root", F.coalesce("next", "root")).alias("root"))
        new = new.checkpoint()
        changed = new.join(roots.withColumnRenamed("root", "old"), "node").where("root != old")
        if changed.isEmpty():
            return new
        roots = new
    raise RuntimeError(f"groups did not settle in {max_rounds} rounds")


def near_duplicate_groups(documents: DataFrame, row_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = 3, seed: int = 42, long_list: int = 2000) -> DataFrame:
    """``(row_id, row_key, print, component)`` for every row; the component is
    the smallest id among the rows whose fingerprints are connected by steps of
    at most ``max_bits`` bits.  Rows with a null id join in but never name a
    group; a group of such rows has a null component.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(row_id).alias("row_id"), text_key(F.col(text)).alias("row_key"),
                            fingerprint_column(F.col(text), shingle_words, seed).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("row_id").alias("least")).checkpoint()
    size = 3 if prints.count() < WIDE_FROM else POSITIONS - max_bits
    links = linked_fingerprints(prints.select("print"), max_bits, min(size, POSITIONS - max_bits), long_list)
    groups = connected_groups(links).withColumnRenamed("node", "print")
    rooted = prints.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(names, "root").select("print", "root", "component")
    return rows.join(named, "print").select("row_id", "row_key", "print", "root", "component")


def keep_one_of_each(documents: DataFrame, row_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id
    (of repeated ids, the smallest text hash); all columns kept.  Of rows that
    share id and text one stays as well."""
    groups = near_duplicate_groups(documents, row_id, text, **settings)
    rank = F.struct(F.col("row_id").isNull().alias("nameless"), "row_id", "row_key")
    chosen = groups.groupBy("root").agg(F.min(rank).alias("first")).select("first.row_id", "first.row_key")
    repeats = groups.groupBy("row_id", "row_key").count()
    chosen = (chosen.alias("c").join(repeats.alias("r"), (F.col("c.row_key") == F.col("r.row_key"))
                                     & F.col("c.row_id").eqNullSafe(F.col("r.row_id")))
              .select("c.row_id", "c.row_key", (F.col("count") > 1).alias("repeated")))
    here = (text_key(documents[text]) == chosen["row_key"]) & documents[row_id].eqNullSafe(chosen["row_id"])
    single = documents.join(chosen.where(~F.col("repeated")), here, "left_semi")
    whole = F.struct(*[documents[c] for c in documents.columns])
    again = (documents.join(chosen.where("repeated"), here, "left_semi")
             .groupBy(F.col(row_id).alias("id"), text_key(F.col(text)).alias("key")).agg(F.first(whole).alias("row"))
             .select("row.*"))
    return single.unionAll(again)
