"""Finds phrases whose words stand together more often than chance has it.

A phrase of two to five words counts if it occurs often enough.  Counting every
phrase of a corpus exactly would shuffle more than the corpus itself, so the
frequent ones are found first:

1. Misra-Gries summaries, one for each hash partition of the phrases, find the
   frequent words, then pairs of such words, then longer phrases made of such
   pairs.  A summary may hold phrases that are rare, but it misses no frequent one.
2. A second pass over the texts counts the phrases found, and their parts, exactly.

What one pass found is handed to the next as a bit array of fixed size, in which
a rare phrase may be taken for a frequent one, never the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse.llm.text import RunHasher, TextBlock, scramble, text_blocks
from txpulse.session import ensure_checkpoint_dir

LONGEST = 5
#: Lengths that each summary pass looks for; a phrase is looked at only if all its parts of the length before passed.
PASSES = ((1,), (2,), (3, 4, 5))

#: Bits of the array that tells which phrases passed, each phrase setting two.
BITS = 1 << 27

#: Phrases that a task counts before it hands them on.
HELD = 2_000_000

#: Bits of a phrase's hash that summaries tell apart, and how many of them name its hash partition.
#: Phrases that share these bits are counted together, which can only make them look more frequent.
KEY_BITS, PART_BITS = 40, 12

BLOCK_BYTES = 2 << 20

#: Languages (under 100 bytes each) whose word counts may be broadcast.
BROADCAST_LANGS = 100_000

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[list(b" \t")] = True


class Phrases:
    """The words of a block of texts, A-Z in lower case, and hashes of its phrases.

    ``salts`` is a number for each text; equal phrases of texts with different
    salts are different phrases.
    """

    def __init__(self, block: TextBlock, salts: np.ndarray, hasher: RunHasher):
        data = block.data.copy()
        data[(data >= 65) & (data <= 90)] += 32
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_ENDS_WORD[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = block.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts], ends[cuts - 1] = inside[1:-1][cuts], inside[1:-1][cuts - 1]
        self.data, self.starts, self.ends = data, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(block.offsets, self.starts, side="right") - 1
        # Words of one text with the same number of piece ends before them stand in one piece.
        piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[self.starts] if len(data) else self.starts
        self.joined = (self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1])
        self.words = scramble(hasher.runs(data, self.starts, self.ends) ^ salts[self.text])

    def hashes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the hash of the phrase that starts at each word, and whether it is one."""
        keys, whole = self.words, np.ones(len(self.words), dtype=bool)
        yield 1, keys, whole
        for size in range(2, LONGEST + 1):
            keys = scramble(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[size - 1:])
            whole = whole[:-1] & self.joined[size - 2:]
            yield size, keys, whole

    def phrase(self, first: int, size: int) -> str:
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(first, first + size)).decode()


def _places(keys: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each key, from the part of it that summaries keep."""
    keys = keys >> np.uint64(64 - KEY_BITS)
    return keys % np.uint64(n_bits), scramble(keys) % np.uint64(n_bits)


def passed(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys have both their bits set."""
    out = np.ones(len(keys), dtype=bool)
    for place in _places(keys, len(bits) * 64):
        out &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return out


def frequent_parts(phrases: Phrases, bits: dict[int, np.ndarray], lengths: tuple[int, ...]
                   ) -> Iterator[np.ndarray]:
    """Hashes of the phrases of the given lengths, all of whose parts of the longest
    shorter length in ``bits`` passed."""
    part = max((size for size in bits if size < lengths[0]), default=0)
    good = None
    for size, keys, whole in phrases.hashes():
        if size == part:
            good = passed(keys, bits[part])
            left = good
        elif good is not None:
            left = left[:len(keys)] & good[size - part:]
        if size in lengths:
            yield keys[whole if good is None else whole & left]
        if size == lengths[-1]:
            return


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class Summary:
    """Misra-Gries counters of keys that arrive with counts.

    With more counters than ``capacity``, the largest that has no room is taken
    off all, and those at zero go.  So a key's counter is at most ``error`` below its
    count.  ``error`` never passes ``allowed``: where it would, the capacity was
    not above the mass divided by ``allowed``, and is doubled instead.
    Summaries merge by adding one's counters to the other.
    """

    def __init__(self, capacity: int, allowed: int):
        self.capacity, self.allowed, self.error = capacity, allowed, 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.arrived = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.arrived += len(keys)
        if self.arrived >= self.capacity:
            self.settle()

    def settle(self) -> None:
        parts = [(self.keys, self.counts), *self.waiting]
        self.keys, self.counts = totals(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        self.waiting, self.arrived = [], 0
        while len(self.keys) > self.capacity:
            place = len(self.counts) - self.capacity - 1
            off = int(np.partition(self.counts, place)[place])
            if self.error + off > self.allowed:
                self.capacity *= 2
                continue
            self.error += off
            left = self.counts > off
            self.keys, self.counts = self.keys[left], self.counts[left] - off

    def at_least(self, threshold: int) -> np.ndarray:
        """Every key whose count reaches the threshold, and maybe some others."""
        self.settle()
        return self.keys[self.counts + self.error >= threshold]


_HASHER, _OTHER_HASHER = RunHasher(0x2545F4914F6CDD1D), RunHasher(0x5851F42D4C957F2D)

#: Columns of counted phrases.
COUNTED = ["lang", "phrase", "size", "count"]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, TextBlock, Phrases]]:
    for batch in batches:
        salts = batch["salt"].to_numpy().astype(np.uint64)
        for block in text_blocks(batch["text"], BLOCK_BYTES):
            yield batch, block, Phrases(block, salts[block.first:block.first + len(block)], _HASHER)


_IN_PART = np.uint64(KEY_BITS - PART_BITS)


def _by_byte(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: the upper ones are mostly 0 and compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def pack_counts(held: list[np.ndarray]) -> pa.RecordBatch:
    """How often each key occurs in ``held``: for each hash partition the distances
    between its sorted keys, which start at the partition's first possible one, and the counts."""
    keys = np.concatenate(held) >> np.uint64(64 - KEY_BITS)
    keys, counts = totals(keys, np.ones(len(keys), dtype=np.int64))
    part, keys = keys >> _IN_PART, keys & ((np.uint64(1) << _IN_PART) - np.uint64(1))
    cuts = np.flatnonzero(np.diff(part)) + 1
    part, keys, counts = part[np.concatenate([[0], cuts])], np.split(keys, cuts), np.split(counts, cuts)
    return pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int32)),
         pa.array([_by_byte(np.diff(k, prepend=np.uint64(0))) for k in keys], pa.binary()),
         pa.array([_by_byte(c) for c in counts], pa.binary())], ["part", "keys", "counts"])


def unpack_counts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part, keys, counts in zip(batch["part"].to_numpy(), batch["keys"], batch["counts"]):
        yield (np.cumsum(_from_bytes(keys.as_py()), dtype=np.uint64) + (np.uint64(part) << _IN_PART),
               _from_bytes(counts.as_py()).astype(np.int64))


def found_phrases(phrases: Phrases, bits: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The phrases of a block that passed, by length: the first word of one
    occurrence of each, and how often it occurs in texts of the same salt."""
    # A second hash, of the words themselves, keeps phrases apart that share the first.
    check = scramble(_OTHER_HASHER.runs(phrases.data, phrases.starts, phrases.ends))
    first = np.arange(len(phrases.words))
    for size, keys, whole in phrases.hashes():
        # A frequent phrase starts with a shorter frequent one.
        first = first[first < len(keys)]
        first = first[whole[first]]
        first = first[passed(keys[first], bits[size])]
        keys, apart = keys[first], check[first]
        for i in range(1, size):
            apart = apart * np.uint64(0x9E3779B97F4A7C15) + check[first + i]
        order = np.lexsort((apart, keys))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(apart[order]) != 0)
        begin = np.flatnonzero(new)
        yield size, first[order[begin]], np.diff(np.append(begin, len(order)))


def frequent_phrases(texts: DataFrame, threshold: int, capacity: int = 1_000_000) -> DataFrame:
    """Every phrase of up to five words that occurs at least ``threshold`` times
    within its ``lang``: ``lang``, ``phrase``, ``size`` in words and ``count``.
    One row of size 0 for each language has the number of its words.

    texts: ``lang`` and ``text``.  capacity: counters that a summary starts with.
    """
    spark = texts.sparkSession
    salted = texts.select("lang", F.xxhash64("lang").alias("salt"), "text")
    found: dict[int, object] = {}

    def bit_arrays() -> dict[int, np.ndarray]:
        return {size: shared.value for size, shared in found.items()}

    for lengths in PASSES:
        def count_in_task(batches: Iterator[pa.RecordBatch], lengths=lengths) -> Iterator[pa.RecordBatch]:
            held, bits = [], bit_arrays()
            for _, _, phrases in _blocks(batches):
                held += [keys for keys in frequent_parts(phrases, bits, lengths) if len(keys)]
                if sum(map(len, held)) >= HELD:
                    yield pack_counts(held)
                    held = []
            if held:
                yield pack_counts(held)

        def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            summary = Summary(capacity, threshold // 2)
            for batch in batches:
                for keys, counts in unpack_counts(batch):
                    summary.add(keys, counts)
            for place in _places(summary.at_least(threshold) << np.uint64(64 - KEY_BITS), BITS):
                yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64))], ["place"])

        places = (salted.mapInArrow(count_in_task, "part int, keys binary, counts binary").repartition("part")
                  .mapInArrow(summarise, "place long"))
        # At most BITS / 64 rows, however large the corpus is.
        rows = places.groupBy(F.shiftright("place", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        bits = np.zeros(BITS // 64, dtype=np.uint64)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(bits)
        found |= {size: shared for size in lengths}

    def count_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bit_arrays()
        for batch, block, phrases in _blocks(batches):
            langs = batch["lang"].slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays(
                [langs, pa.array([""] * len(block)), pa.array([0] * len(block), pa.int32()),
                 pa.array(np.bincount(phrases.text, minlength=len(block)))], COUNTED)
            for size, example, counts in found_phrases(phrases, bits):
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(phrases.text[example])), pa.array([phrases.phrase(i, size) for i in example.tolist()],
                                                                           pa.string()),
                     pa.array(np.full(len(example), size, dtype=np.int32)), pa.array(counts)], COUNTED)

    counted = salted.mapInArrow(count_exactly, "lang string, phrase string, size int, count long")
    return (counted.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= threshold) | (F.col("size") == 0)))


def _parts(words: Column, size: Column) -> Column:
    """Every run of two or more words that is shorter than the whole phrase."""
    def runs(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.when(size > 2, F.flatten(F.transform(F.sequence(F.lit(2), size - 1), runs)))


def score_phrases(phrases: DataFrame, contained_percent: int = 100) -> DataFrame:
    """Phrases of two or more words with their score: ``lang, phrase, a, l, r, n, score``.

    phrases: a table as :func:`frequent_phrases` returns it; it is read several
    times.  A phrase that occurs ``a`` times is cut in two parts that occur ``l``
    and ``r`` times among ``n`` words; it scores 1000 a n / (l r), rounded down,
    at its weakest cut, the first of equal ones.  A phrase inside a longer one
    that has at least ``contained_percent`` of its occurrences is left out.
    """
    words = F.split("phrase", " ")
    whole = phrases.where("size > 1").withColumn("words", words)
    cuts = whole.select("lang", "phrase", "size", F.col("count").alias("a"), "words",
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    known = phrases.where("size > 0")
    total = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    if total.count() <= BROADCAST_LANGS:
        total = F.broadcast(total)
    exact = "cast({} as decimal(19,0))".format
    score = F.expr(f"(cast(1000 as decimal(4,0)) * ({exact('a')} * {exact('n')})) div ({exact('l')} * {exact('r')})")
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
              .join(total, "lang").withColumn("score", score))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = (whole.select("lang", "count", F.explode(_parts(F.col("words"), F.col("size"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    contained = 100 * F.col("longer") >= contained_percent * F.col("a")
    return (weakest.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(contained, F.lit(False)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", threshold: int = 100,
                 most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are separated by spaces and tabs; punctuation ``.,;:!?`` and line
    breaks end a phrase.  A null language is ``und``, a null text has no words,
    repeated rows count each time, and a phrase needs ``threshold`` occurrences.
    Equal scores are ordered by occurrences, then by the phrase's bytes.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    scored = score_phrases(frequent_phrases(texts, threshold).checkpoint())
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
