"""Language identification with a bidirectional gated recurrent network.

The network reads a text's bytes in both directions, gives every position a
probability for each language, and a document's probabilities are the means
over all its positions.  It is trained here, in numpy, by backpropagation
through time on a bounded sample of labelled rows.

Texts are read in segments of fixed length counted from the text's start, so a
text gets the same answer in whatever batch it is.  The gates use the softsign
function, x / (1 + |x|), which costs a fraction of tanh.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txpulse.llm.text import TextBlock, text_blocks, text_key

UNKNOWN = "und"
PAD = 256


def _softsign(x: np.ndarray, work: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place."""
    np.abs(x, out=work)
    work += 1
    x /= work
    return x


class ByteReader:
    """One direction of the network.

    ``inputs`` holds what each byte adds to the update gate, the reset gate and
    the candidate state; ``recurrent`` maps the state to the same three parts.
    """

    def __init__(self, rng: np.random.Generator, hidden: int, classes: int):
        self.hidden = hidden
        self.inputs = rng.normal(0, 0.3, (3 * hidden, PAD + 1)).astype(np.float32)
        self.recurrent = rng.normal(0, 0.5 / np.sqrt(hidden), (3 * hidden, hidden)).astype(np.float32)
        self.output = rng.normal(0, 0.3, (classes, hidden)).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output]

    def read(self, steps: np.ndarray, logits: np.ndarray, order: range) -> None:
        """Add this direction's part of every position's logits.

        steps: byte values, (position, lane); logits: (position, class, lane).
        A lane's state stays as it is at padding.
        """
        h, lanes = self.hidden, steps.shape[1]
        state = np.zeros((h, lanes), dtype=np.float32)
        gates, sums, work = (np.empty((3 * h, lanes), dtype=np.float32) for _ in range(3))
        out = np.empty((self.output.shape[0], lanes), dtype=np.float32)
        for t in order:
            np.take(self.inputs, steps[t], axis=1, out=gates, mode="clip")
            np.matmul(self.recurrent, state, out=sums)
            both = gates[:2 * h]
            both += sums[:2 * h]
            _softsign(both, work[:2 * h])
            both += 1
            both *= 0.5
            update, reset, candidate = gates[:h], gates[h:2 * h], gates[2 * h:]
            reset *= sums[2 * h:]
            candidate += reset
            _softsign(candidate, work[2 * h:])
            state -= candidate
            state *= update
            state += candidate
            np.matmul(self.output, state, out=out)
            logits[t] += out

    def learn(self, steps: np.ndarray, order: list[int]):
        """Forward pass that keeps what the backward pass needs."""
        h, lanes = self.hidden, steps.shape[1]
        state, kept = np.zeros((h, lanes), dtype=np.float32), {}
        for t in order:
            x, s = self.inputs[:, steps[t]], self.recurrent @ state
            pre = x[:2 * h] + s[:2 * h]
            gate = 0.5 + 0.5 * pre / (1 + np.abs(pre))
            z, r = gate[:h], gate[h:]
            c = x[2 * h:] + r * s[2 * h:]
            n = c / (1 + np.abs(c))
            new = n + z * (state - n)
            kept[t] = (state, pre, z, r, s[2 * h:], c, n, new)
            state = new
        return kept

    def gradients(self, steps: np.ndarray, order: list[int], kept: dict, errors: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time; errors: (position, class, lane)."""
        h = self.hidden
        d_in, d_rec, d_out = (np.zeros_like(p) for p in self.parameters())
        d_state = np.zeros((h, steps.shape[1]), dtype=np.float32)
        d_inputs = np.empty((len(order), *self.inputs.shape[:1], steps.shape[1]), dtype=np.float32)
        for t in reversed(order):
            state, pre, z, r, s, c, n, new = kept[t]
            d_out += errors[t] @ new.T
            d_new = d_state + self.output.T @ errors[t]
            d_c = d_new * (1 - z) / (1 + np.abs(c)) ** 2
            d_gate = np.concatenate([d_new * (state - n), d_c * s]) * 0.5 / (1 + np.abs(pre)) ** 2
            d_inputs[t] = np.concatenate([d_gate, d_c])
            d_s = np.concatenate([d_gate, d_c * r])
            d_rec += d_s @ state.T
            d_state = d_new * z + self.recurrent.T @ d_s
        for part in range(3 * h):
            d_in[part] = np.bincount(steps.ravel(), d_inputs[:, part].ravel(), PAD + 1)
        d_in[:, PAD] = 0
        return [d_in, d_rec, d_out]


class LanguageNetwork:
    """Bidirectional network with one output for each language."""

    def __init__(self, languages: list[str], hidden: int = 8, segment: int = 128, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.segment = languages, segment
        self.forward, self.backward = (ByteReader(rng, hidden, len(languages)) for _ in range(2))
        self.bias = np.zeros(len(languages), dtype=np.float32)
        for reader in (self.forward, self.backward):
            # At padding the update gate is fully open towards the old state.
            reader.inputs[:, PAD] = 0
            reader.inputs[:hidden, PAD] = 1e9

    def fit(self, segments: np.ndarray, labels: np.ndarray, steps: int = 200, batch: int = 192,
            rate: float = 0.012, seed: int = 7) -> LanguageNetwork:
        """Train on byte segments (row, position) with a language number each;
        every position is asked for its segment's language.  A third of the
        segments are cut short, so that the network meets very short texts too."""
        rng = np.random.default_rng(seed)
        parameters = [*self.forward.parameters(), *self.backward.parameters(), self.bias]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        order = list(range(segments.shape[1]))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(segments), batch)
            x, wanted = segments[rows].T, labels[rows]
            length = np.where(rng.random(batch) < 1 / 3, rng.integers(3, len(order), batch), len(order))
            x = np.where(np.arange(len(order))[:, None] < length, x, PAD)
            ahead, back = self.forward.learn(x, order), self.backward.learn(x, order[::-1])
            logits = np.stack([self.forward.output @ ahead[t][-1] + self.backward.output @ back[t][-1]
                               for t in order]) + self.bias[:, None]
            errors = np.exp(logits - logits.max(1, keepdims=True))
            errors /= errors.sum(1, keepdims=True)
            errors[:, wanted, np.arange(batch)] -= 1
            real = x != PAD
            errors *= (real / real.sum())[:, None, :]
            errors = errors.astype(np.float32)
            slopes = [*self.forward.gradients(x, order, ahead, errors),
                      *self.backward.gradients(x, order[::-1], back, errors), errors.sum((0, 2))]
            norm = np.sqrt(sum(float((g * g).sum()) for g in slopes))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, m, v in zip(parameters, slopes, means, squares):
                g = g / max(1.0, norm)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; zeros for an empty text."""
        size, sizes = self.segment, np.diff(block.offsets)
        parts = -(-sizes // size)
        text_of = np.repeat(np.arange(len(block)), parts)
        first = np.cumsum(parts) - parts
        starts = block.offsets[:-1][text_of] + size * (np.arange(parts.sum()) - first[text_of])
        ends = np.minimum(starts + size, block.offsets[1:][text_of])
        sums = np.zeros((len(block), len(self.languages)))
        for a in range(0, len(starts), 4096):
            s, e = starts[a:a + 4096], ends[a:a + 4096]
            at = np.arange(size)[:, None] + s
            real = at < e
            steps = np.where(real, block.data[np.minimum(at, len(block.data) - 1)], PAD).astype(np.intp)
            logits = np.zeros((size, len(self.languages), len(s)), dtype=np.float32)
            logits += self.bias[:, None]
            self.forward.read(steps, logits, range(size))
            self.backward.read(steps, logits, range(size - 1, -1, -1))
            np.clip(logits, -60, 60, out=logits)
            np.exp(logits, out=logits)
            logits /= logits.sum(1, keepdims=True)
            logits *= real[:, None, :]
            np.add.at(sums, text_of[a:a + 4096], logits.sum(0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def byte_segments(texts: list[str], length: int) -> np.ndarray:
    out = np.full((len(texts), length), PAD, dtype=np.intp)
    for row, text in zip(out, texts):
        data = np.frombuffer(text.encode()[:length], dtype=np.uint8)
        row[:len(data)] = data
    return out


def train_language_network(labelled: DataFrame, text: str = "text", lang: str = "lang", row_id: str = "doc_id",
                           rows_per_language: int = 400, passages: int = 4, passage_chars: int = 96,
                           **settings) -> LanguageNetwork | None:
    """Fit the network on a bounded, repeatable sample of labelled rows.

    Of each language at most ``rows_per_language`` rows are used, those with the
    smallest hashes, and of each row ``passages`` passages of ``passage_chars``
    characters spread over the whole text.  These three parameters bound what
    reaches the driver.  Rows without a language or a letter teach nothing;
    without any usable row there is no network (None).
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(row_id).alias("id")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    draw = F.xxhash64(F.col("id"), text_key(F.col("text")))
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(min(1.0, 2 * rows_per_language / counts[name])))
                         for name in languages])
    near = rows.withColumn("draw", draw).where((F.pmod("draw", F.lit(1 << 20)) / (1 << 20)) < share)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    step = F.greatest(F.lit(0), F.length("text") - passage_chars) / max(1, passages - 1)
    cut = F.transform(F.sequence(F.lit(0), F.lit(passages - 1)),
                      lambda i: F.substring("text", (F.lit(1) + i * step).cast("int"), F.lit(passage_chars)))
    sample = (near.withColumn("place", place).where(F.col("place") <= rows_per_language)
              .select("lang", "place", F.explode(F.array_distinct(cut)).alias("part"))
              .orderBy("lang", "place", "part").toArrow())
    number = {name: i for i, name in enumerate(languages)}
    labels = np.array([number[x] for x in sample["lang"].to_pylist()], dtype=np.intp)
    segments = byte_segments(sample["part"].to_pylist(), passage_chars)
    # Rare languages are repeated so that each is seen equally often.
    rng = np.random.default_rng(11)
    most = np.bincount(labels).max()
    even = np.concatenate([rng.choice(np.flatnonzero(labels == k), most) for k in np.unique(labels)])
    return LanguageNetwork(languages, **settings).fit(segments[even], labels[even])


def language_column(network: LanguageNetwork | None, text: Column) -> Column:
    """Struct ``(lang, score)`` of a text: the likeliest language and its mean
    probability; ``und`` and 0 for null, for texts without a letter, and where
    there was nothing to learn from."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def label(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for block in text_blocks(texts):
            p = network.probabilities(block)
            best = p.argmax(1)
            names += [network.languages[k] for k in best]
            scores += [round(float(x), 5) for x in np.minimum(p[np.arange(len(p)), best], 1.0)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), label(text)).otherwise(unknown)


def identify_language(documents: DataFrame, network: LanguageNetwork | None, text: str = "text",
                      into: str = "language") -> DataFrame:
    """Add the struct column ``into`` with every row's language and score."""
    return documents.withColumn(into, language_column(network, F.col(text)))
