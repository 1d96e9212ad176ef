"""Quality scores from a byte-level convolutional network.

Learned filters slide over overlapping chunks that together cover the whole
text.  The strongest response of every filter anywhere in the text feeds one
logistic unit, whose output is the probability that a reader would label the
text good.  The network is trained here, in numpy, on a bounded sample of
labelled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse.llm.text import TextBlock, text_blocks, text_key

PAD = 256


class ChunkNetwork:
    """``filters`` over chunks of ``width`` bytes, one chunk every ``stride`` bytes."""

    def __init__(self, filters: int = 16, width: int = 16, stride: int = 8, embedding: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.width, self.stride = width, stride
        self.embedding = rng.normal(0, 0.5, (PAD + 1, embedding)).astype(np.float32)
        self.embedding[PAD] = 0
        self.filters = rng.normal(0, 1 / np.sqrt(width), (width, embedding, filters)).astype(np.float32)
        self.lift = np.zeros(filters, dtype=np.float32)
        self.output = rng.normal(0, 0.1, filters).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)

    def tables(self) -> np.ndarray:
        """What each byte value adds to each filter at each place of a chunk: (place, filter, byte)."""
        return np.ascontiguousarray(np.einsum("be,wef->wfb", self.embedding, self.filters))

    def responses(self, block: TextBlock, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter responses of all chunks, the bytes of the chunks, and each text's first chunk."""
        sizes = np.diff(block.offsets)
        parts = -(-sizes // self.stride)
        text_of = np.repeat(np.arange(len(block)), parts)
        first = np.cumsum(parts) - parts
        starts = block.offsets[:-1][text_of] + self.stride * (np.arange(parts.sum()) - first[text_of])
        ends = block.offsets[1:][text_of]
        chunks = np.empty((self.width, len(starts)), dtype=np.intp)
        values = np.repeat(self.lift[:, None], len(starts), axis=1)
        part = np.empty_like(values)
        for w in range(self.width):
            at = starts + w
            chunks[w] = np.where(at < ends, block.data[np.minimum(at, len(block.data) - 1)], PAD)
            np.take(tables[w], chunks[w], axis=1, out=part, mode="clip")
            values += part
        return np.maximum(values, 0, out=values), chunks, first

    def pooled(self, block: TextBlock, tables: np.ndarray) -> np.ndarray:
        """(filter, text): the strongest response of each filter; 0 for an empty text."""
        out = np.zeros((len(self.lift), len(block)), dtype=np.float32)
        filled = np.flatnonzero(np.diff(block.offsets) > 0)
        if len(filled):
            values, _, first = self.responses(block, tables)
            out[:, filled] = np.maximum.reduceat(values, first[filled], axis=1)
        return out

    def scores(self, block: TextBlock, tables: np.ndarray) -> np.ndarray:
        z = self.output @ self.pooled(block, tables) + self.bias
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -50, 50)))

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = 600, batch: int = 48, rate: float = 0.01,
            decay: float = 1e-3, seed: int = 5) -> ChunkNetwork:
        """Train on texts with labels 0 and 1, as many of each in every step;
        the bias then moves back to the labels' real proportion."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == k) for k in (0, 1)]
        if not (len(groups[0]) and len(groups[1])):
            self.output[:] = 0
            self.bias[:] = 4.0 if len(groups[1]) else -4.0
            return self
        coded = [np.frombuffer(t.encode(), dtype=np.uint8) for t in texts]
        parameters = [self.embedding, self.filters, self.lift, self.output, self.bias]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(g, batch // 2) for g in groups])
            rows = rows[[len(coded[r]) > 0 for r in rows]]
            if not len(rows):
                continue
            block = TextBlock(0, np.concatenate([coded[r] for r in rows]),
                              np.concatenate([[0], np.cumsum([len(coded[r]) for r in rows])]))
            values, chunks, first = self.responses(block, self.tables())
            bounds = [*first, values.shape[1]]
            best = np.stack([a + values[:, a:b].argmax(1) for a, b in zip(bounds, bounds[1:])], axis=1)
            top = np.take_along_axis(values, best, axis=1)
            z = self.output @ top + self.bias
            error = ((1 / (1 + np.exp(-np.clip(z, -50, 50)))) - labels[rows]).astype(np.float32) / len(rows)
            d_top = self.output[:, None] * error * (top > 0)
            picked = chunks[:, best]
            seen = self.embedding[picked]
            d_filters = np.einsum("wfte,ft->wef", seen, d_top)
            d_embedding = np.zeros_like(self.embedding)
            np.add.at(d_embedding, picked, np.einsum("wef,ft->wfte", self.filters, d_top))
            d_embedding[PAD] = 0
            slopes = [d_embedding, d_filters, d_top.sum(1), top @ error + decay * self.output, error.sum(keepdims=True)]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, m, v in zip(parameters, slopes, means, squares):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self

    def shift(self, log_odds: float) -> ChunkNetwork:
        self.bias += np.float32(log_odds)
        return self


def train_quality_network(labelled: DataFrame, text: str = "text", label: str = "quality", row_id: str = "doc_id",
                          rows_per_label: int = 1000, passages: int = 16, passage_chars: int = 200,
                          **settings) -> ChunkNetwork:
    """Fit the network on a bounded, repeatable sample of rows labelled 0 or 1.

    Of each label at most ``rows_per_label`` rows are used, those with the
    smallest hashes; a text longer than ``passages`` x ``passage_chars``
    characters is represented by that many passages spread over all of it.
    These parameters bound what reaches the driver.  With one label or none the
    network answers with that label's side (none: low) for every text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label"), F.col(row_id).alias("id")).where(
        F.col("text").isNotNull() & F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, 2 * rows_per_label / counts.get(1, 1))).otherwise(
        min(1.0, 2 * rows_per_label / counts.get(0, 1)))
    near = rows.withColumn("draw", F.xxhash64("id", text_key(F.col("text")))).where(
        F.pmod("draw", F.lit(1 << 20)) / (1 << 20) < share)
    whole = F.length("text") <= passages * passage_chars
    step = (F.length("text") - passage_chars) / (passages - 1)
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(passages - 1)), lambda i: F.substring(
        "text", (F.lit(1) + i * step).cast("int"), F.lit(passage_chars))), "")
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    sample = (near.withColumn("place", place).where(F.col("place") <= rows_per_label)
              .select("label", "place", F.when(whole, F.col("text")).otherwise(spread).alias("part"))
              .orderBy("label", "place").toArrow())
    network = ChunkNetwork(**settings).fit(sample["part"].to_pylist(), np.array(sample["label"].to_pylist(), dtype=int))
    if len(counts) == 2:
        network.shift(float(np.log(counts[1] / counts[0])))
    return network


def quality_score(network: ChunkNetwork, text: Column) -> Column:
    """Probability of label 1 for a text; null counts as an empty text."""
    tables = network.tables()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [network.scores(block, tables) for block in text_blocks(texts)]
        return pa.array(np.round(np.concatenate(parts), 5) if parts else [], pa.float64())

    return score(text)
