"""Finds secrets in texts by pattern and by zstandard novelty.

Three patterns find credentials by their form: values assigned to a name such
as ``password``, access keys with a known prefix, and long hexadecimal runs.
A fourth kind, ``novel``, needs no form: a long token next to a sensitive word
is compressed behind its surrounding text, with a dictionary of common code
identifiers.  Words and identifiers cost few extra bytes there; a random key
costs nearly its whole length and is reported.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SENSITIVE = re.compile(r"(?:key|secret|token|auth|bearer|credential|passw(?:or)?d|private|signature)",
                        re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_SHORTEST = 20
_ENCODED_LINE = re.compile(r"[A-Za-z0-9+/=]{60,}")
#: What is left of a key in PEM form after its last long line; line breaks can be written as ``\\n``.
_PEM_REST = re.compile(r"(?:\\[nr]|[^\w+/=\\-])*([\w+/=][^\\-]{0,40}?)(?:\\[nr]|\s)*-----END")

#: Common identifiers of source code and configuration files.
IDENTIFIERS = (
    "access account address admin algorithm application argument array assert async attribute authorization await "
    "backend balance base64 boolean buffer callback certificate channel charset class client cluster column command "
    "commit config configuration connection const constructor container content context controller cookie counter "
    "create database datetime default define delete dependency description destination developer directory disabled "
    "document domain element enabled encoding encrypt endpoint environment exception execute export expression "
    "extends factory false filename filter final firstName float format framework function generate getElementById "
    "global group handler header hostname identifier implements import include index instance integer interface "
    "internal iterator javascript lastName length library license listener localhost location logger manager message "
    "metadata method middleware module namespace network notification null number object operation option override "
    "package parameter parent password path pattern payload permission pipeline platform plugin position private "
    "process production profile project promise property protected protocol provider public python query random "
    "receive record redirect reference register repository request require resource response result return router "
    "schema script secret security select serialize server service session settings signature source static status "
    "storage stream string struct subscription success system table template test thread timeout timestamp token "
    "transaction transform true type undefined unique update upload user userName utility validate value variable "
    "version void warning webhook websocket while workspace wrapper"
)


@cache
def _compressor() -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=False, write_content_size=False)


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes that the candidate adds to its surroundings, for each of its characters."""
    around = (before + after).encode()
    whole = (before + after + candidate).encode()
    return (len(_compressor().compress(whole)) - len(_compressor().compress(around))) / len(candidate)


def _surroundings(text: str, start: int, end: int, context: int) -> tuple[str, str]:
    """Up to ``context`` characters before and after a token.

    Copies of the token and lines of encoded data are blanked out there: beside
    them a random key would look like known or ordinary text.
    """
    key = max((part.strip("+/_-") for part in text[start:end].split("=")), key=len)
    wide = context + max(len(key), 80)

    def blank(part: str) -> str:
        return _ENCODED_LINE.sub(lambda m: " " * len(m[0]), part.replace(key, " " * len(key)))

    before, after = blank(text[max(0, start - wide):start]), blank(text[end:end + wide])
    return before[max(0, len(before) - context):], after[:context]


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with spaces in place of the spans."""
    out, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            start = max(start, at)
            out += [text[at:start], " " * (end - start)]
            at = end
    return "".join(out) + text[at:]


def find_secrets(text: str, context: int = 200, reach: int = 40, least_novelty: float = 0.7) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then by kind.

    Within a kind spans don't overlap.  A ``novel`` span lies outside all others,
    mixes letters with digits, has a sensitive word or another ``novel`` span at
    most ``reach`` characters before it and adds at least ``least_novelty`` bytes
    a character to the ``context`` characters on either side.  Further lines of
    encoded data need no digit, and the short last line of a key in PEM form is
    a span too.
    """
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    free = _without(text, [(start, end) for _, start, end in spans])
    last = 0
    for word in _SENSITIVE.finditer(text):
        last, limit, goes_on = max(last, word.end()), word.end() + reach, False
        # Only the start is bounded; the token goes on to its real end.
        while first := _CANDIDATE.search(free, last, limit + _SHORTEST):
            start, last = _CANDIDATE.match(free, first.start()).span()
            token = free[start:last]
            mixed = any(c.isdigit() for c in token) and any(c.isalpha() for c in token)
            if not mixed and not (goes_on and _ENCODED_LINE.fullmatch(token)):
                continue
            if novelty(token, *_surroundings(text, start, last, context)) >= least_novelty:
                spans.append(("novel", start, last))
                limit, goes_on = last + reach, True
                if rest := _PEM_REST.match(free, last):
                    spans.append(("novel", *rest.span(1)))
                    last = rest.end()
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """Array of ``(kind, start, end)`` for a text; empty for null."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        found = ([{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py() or "")] for t in texts)
        return pa.array(list(found), kind)

    return spans(text)


def redact(text: str, mark: str = "[REDACTED]") -> str:
    """The text with every secret replaced by a mark; overlapping spans give one mark."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(documents: DataFrame, text: str = "text", length: str | None = "n_chars",
                   mark: str = "[REDACTED]") -> DataFrame:
    """The documents with secrets replaced in their texts; ``length``, if it is a
    column, follows the new texts where they changed.  Null texts stay null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if (t := x.as_py()) is None else redact(t, mark) for x in texts], pa.string())

    out = documents.withColumn("__clean", clean(F.col(text)))
    if length in documents.columns:
        changed = ~F.col(text).eqNullSafe(F.col("__clean"))
        new = F.length("__clean").cast(documents.schema[length].dataType)
        out = out.withColumn(length, F.when(changed, new).otherwise(F.col(length)))
    return out.withColumn(text, F.col("__clean")).drop("__clean")
