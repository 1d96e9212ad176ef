"""Token counts that follow edits without encoding a text again.

A text is split into pre-tokens, which a byte-pair tokenizer encodes one by one,
so a text's count is the sum over them.  Groups of pre-tokens are the leaves of
a segment tree that holds characters and tokens of every subtree.  An edit opens
the leaves that it touches, encodes the pre-tokens at the edit with one before
it, and goes on until a new boundary falls on an old one; then the sums above
are updated.

Trees are stored beside the texts: :func:`token_tree` encodes a text once, and
:func:`edited_text` works on the stored tree and returns the one to store next.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the tokenizers with ``.tiktoken`` rank files split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A place where every text is split, whatever stands around it.
_SURE_CUT = regex.compile(r"\p{L}(?= \p{L})")


class PieceCounter:
    """Counts tokens of pre-tokens, remembering those it met."""

    def __init__(self, ranks: bytes, remembered: int = 50_000):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("counter", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        self.split, self.known, self.remembered = regex.compile(PATTERN), {}, remembered

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            n = len(self.encoding.encode_ordinary(piece))
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[piece] = n
        return n


def _summed(leaves: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sums of a tree's nodes: the root at 1, the children of ``i`` at ``2i`` and ``2i + 1``."""
    size = 1 << (max(len(leaves), 1) - 1).bit_length()
    sums = [(0, 0)] * size + leaves + [(0, 0)] * (size - len(leaves))
    for node in range(size - 1, 0, -1):
        (a, b), (c, d) = sums[2 * node], sums[2 * node + 1]
        sums[node] = a + c, b + d
    return sums


class TokenTree:
    """Segment tree over a text's pre-tokens.

    sums: those of a stored tree of this text; without them the text is encoded.
    ``encoded`` is how many pre-tokens edits have encoded so far.
    """

    def __init__(self, text: str, counter: PieceCounter, leaf_chars: int = 120,
                 sums: list[tuple[int, int]] | None = None):
        self.text, self.counter, self.leaf_chars, self.encoded = text, counter, leaf_chars, 0
        self.sums = _summed(self._encode_leaves()) if sums is None else sums
        self.size = len(self.sums) // 2
        self.leaves: list[list[tuple[int, int]] | None] = [None] * self.size

    def _encode_leaves(self) -> list[tuple[int, int]]:
        cuts = [0]
        while cut := _SURE_CUT.search(self.text, cuts[-1] + self.leaf_chars):
            cuts.append(cut.end())
        parts = (self.text[a:b] for a, b in zip(cuts, [*cuts[1:], len(self.text)]))
        return [(len(p), len(self.counter.encoding.encode_ordinary(p))) for p in parts]

    def to_store(self) -> list[tuple[int, int]]:
        """The sums to store with the text.  Leaves that edits have made long are
        divided, so that later edits open short ones."""
        leaves = self.sums[self.size:]
        if all(pieces is None or chars <= 4 * self.leaf_chars for pieces, (chars, _) in zip(self.leaves, leaves)):
            return self.sums
        divided = []
        for pieces, whole in zip(self.leaves, leaves):
            if pieces is None or whole[0] <= 4 * self.leaf_chars:
                divided += [whole] if whole[0] else []
                continue
            chars = tokens = 0
            for piece in pieces:
                chars, tokens = chars + piece[0], tokens + piece[1]
                if chars >= self.leaf_chars:
                    divided.append((chars, tokens))
                    chars = tokens = 0
            divided += [(chars, tokens)] if chars else []
        return _summed(divided)

    def _open(self, leaf: int, text: str, start: int) -> list[tuple[int, int]]:
        """Characters and tokens of each pre-token of a leaf, which starts at ``start`` of ``text``."""
        if self.leaves[leaf] is None:
            pieces, end = [], start + self.sums[self.size + leaf][0]
            # A pre-token can depend on the character after it, so the text is not cut at the leaf's end.
            for found in self.counter.split.finditer(text, start):
                if found.start() >= end:
                    break
                piece = found[0]
                pieces.append((len(piece), self.counter.count(piece)))
            self.leaves[leaf] = pieces
        return self.leaves[leaf]

    def _leaf_sum(self, leaf: int) -> tuple[int, int]:
        pieces = self.leaves[leaf]
        return sum(p[0] for p in pieces), sum(p[1] for p in pieces)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.size, start

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end``; both are cut to the text."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        moved, old = len(new) - (end - start), self.text
        # A pre-token depends on at most one character after the one that follows it.
        leaf, at = self._find(max(0, start - 2))
        kept = []
        for piece in self._open(leaf, old, at):
            if at + piece[0] >= start - 1:
                break
            kept.append(piece)
            at += piece[0]
        old_leaf, old_index, old_at = leaf, len(kept), at
        self.text = old[:start] + new + old[end:]
        place, fresh = at, []
        while place < len(self.text):
            piece = self.counter.split.match(self.text, place)[0]
            fresh.append((len(piece), self.counter.count(piece)))
            place += len(piece)
            while old_at < place - moved and old_leaf < len(self.leaves):
                if old_index < len(pieces := self._open(old_leaf, old, old_at)):
                    old_at += pieces[old_index][0]
                    old_index += 1
                else:
                    old_leaf, old_index = old_leaf + 1, 0
            if place >= start + len(new) and old_at == place - moved and old_at >= end:
                break
        else:
            old_leaf, old_index = len(self.leaves), 0
        self.encoded += len(fresh)
        rest = self.leaves[old_leaf][old_index:] if old_leaf < len(self.leaves) else []
        touched = range(leaf, min(old_leaf, len(self.leaves) - 1) + 1)
        for i in touched:
            self.leaves[i] = []
        self.leaves[leaf] = kept + fresh
        if rest:
            self.leaves[old_leaf] = self.leaves[old_leaf] + rest
        parents = set()
        for i in touched:
            self.sums[self.size + i] = self._leaf_sum(i)
            parents.add((self.size + i) // 2)
        while parents - {0}:
            for node in parents:
                self._add_up(node)
            parents = {node // 2 for node in parents} - {0}


def read_ranks(path: str | None = None) -> bytes:
    """A ``.tiktoken`` rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def _tree_array(trees: list[list[tuple[int, int]]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, trees)])
    nodes = np.array([node for tree in trees for node in tree], dtype=np.int32).reshape(-1, 2)
    fields = [pa.array(np.ascontiguousarray(nodes[:, i])) for i in range(2)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["chars", "tokens"]))


def _counter_of(spark: SparkSession, ranks: bytes) -> Callable[[], PieceCounter]:
    """Gives a worker's tokenizer, made once in each Python process."""
    shared = spark.sparkContext.broadcast(ranks)
    made: list[PieceCounter] = []

    def counter() -> PieceCounter:
        if not made:
            made.append(PieceCounter(shared.value))
        return made[0]

    return counter


def token_tree(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """A text's segment tree, to be stored beside it: an array of ``(chars, tokens)``
    for each node, see :func:`tree_tokens`.  Null texts count as empty."""
    counter = _counter_of(spark, ranks)

    @F.arrow_udf("array<struct<chars:int,tokens:int>>")
    def build(texts: pa.Array) -> pa.Array:
        return _tree_array([TokenTree(t.as_py() or "", counter()).sums for t in texts])

    return build(text)


def tree_tokens(tree: Column) -> Column:
    """How many tokens the text of a stored tree has."""
    return tree[1]["tokens"].cast("long")


def edited_text(spark: SparkSession, text: Column, tree: Column, edits: Column, ranks: bytes) -> Column:
    """Struct of a text after its edits: ``text``, its ``tree`` and ``n_encoded``,
    the pre-tokens that the edits encoded.

    tree: the text's stored tree; what no edit touches is not encoded again.
    edits: array of ``(start, end, text)``, replacements in characters, applied
    in order, each to the text that the one before left.  Null texts count as
    empty, null edits as none, and a null tree is built from the text.
    """
    counter = _counter_of(spark, ranks)

    @F.arrow_udf("struct<text:string,tree:array<struct<chars:int,tokens:int>>,n_encoded:long>")
    def apply(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        edited = []
        nodes = trees.flatten()
        nodes = list(zip(nodes.field(0).to_pylist(), nodes.field(1).to_pylist()))
        ends = np.cumsum(trees.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        for text, first, last, steps in zip(texts.to_pylist(), [0, *ends], ends, changes.to_pylist()):
            edited.append(TokenTree(text or "", counter(), sums=nodes[first:last] or None))
            for step in steps or []:
                edited[-1].edit(step["start"] or 0, step["end"] or 0, step["text"] or "")
        return pa.StructArray.from_arrays(
            [pa.array([t.text for t in edited], pa.string()), _tree_array([t.to_store() for t in edited]),
             pa.array([t.encoded for t in edited], pa.int64())], ["text", "tree", "n_encoded"])

    return apply(text, tree, edits)
