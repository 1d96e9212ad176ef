"""Rearranges texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at two drawn places between its
units.  One match of the repeated unit against the whole text keeps the end of
every repetition: how many there are is the number of units, and the ends
themselves are the offsets of both cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks of prefix, suffix and middle; a text that holds one of them stays as it is.
MARKS = ("<P>", "<S>", "<M>")

CODE_POINT = r"(?s:.)"

#: A match keeps about 100 bytes for each unit, so longer texts are matched in sections of this many characters.
SECTION_CHARS = 1 << 20


def unit_ends(text: str, units: regex.Pattern, section: int = SECTION_CHARS) -> np.ndarray | None:
    """Where each unit of the text ends; None if units don't cover the text.

    ``units`` is a pattern of the form ``(unit)*``.  In a text longer than
    ``section`` the last unit of a section, which its end may have cut short,
    starts the next one.
    """
    found, at = [], 0
    while len(text) - at > section:
        match = units.match(text, at, at + section)
        ends = match.ends(1)[:-1]
        if not ends:
            section *= 2
            continue
        found.append(np.array(ends, dtype=np.int64))
        at = ends[-1]
    match = units.fullmatch(text, at)
    if match is None:
        return None
    return np.concatenate([*found, np.array(match.ends(1), dtype=np.int64)])


def cut_places(text: Column, first: Column, second: Column, unit: str = CODE_POINT) -> Column:
    """``(units, low, high)``: the number of units and the character offsets of
    two cuts, after ``first`` and ``second`` units modulo one more than there are.
    All are null if units don't cover the text."""
    pattern, kind = f"({unit})*", pa.struct([(name, pa.int64()) for name in ("units", "low", "high")])

    @F.arrow_udf("struct<units:long,low:long,high:long>")
    def places(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        units, out = regex.compile(pattern), []
        for text, a, b in zip(texts, firsts.to_pylist(), seconds.to_pylist()):
            ends = unit_ends(text.as_py() or "", units)
            if ends is None:
                out.append({"units": None, "low": None, "high": None})
                continue
            n = len(ends)
            low, high = (int(ends[k - 1]) if k else 0 for k in sorted((a % (n + 1), b % (n + 1))))
            out.append({"units": n, "low": low, "high": high})
        return pa.array(out, kind)

    return places(text, first, second)


def fill_in_middle(text: Column, row_id: Column, seed: int = 1, unit: str = CODE_POINT, plain_percent: int = 10,
                   suffix_first_percent: int = 20, marks: tuple[str, str, str] = MARKS) -> Column:
    """A struct: ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The cuts, the ``plain_percent`` of texts that stay as they are (form
    ``plain``) and the ``suffix_first_percent`` of the others that start with
    their suffix (``spm``, the rest ``psm``) are drawn from a hash of the seed
    and the row's id, so repeated ids are treated alike.  A null text counts as
    empty.  Empty texts, texts that hold a mark and texts that units don't cover
    are plain; plain texts have null lengths.  ``unit`` is a pattern without
    capturing groups that never matches an empty text.
    """
    prefix_mark, suffix_mark, middle_mark = map(F.lit, marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(text, F.lit(""))
    places = cut_places(whole, draws[0], draws[1], unit)
    low, high = places["low"].cast("int"), places["high"].cast("int")
    marked = F.contains(whole, prefix_mark) | F.contains(whole, suffix_mark) | F.contains(whole, middle_mark)
    form = (F.when((whole == "") | marked | low.isNull() | (draws[2] % 100 >= 100 - plain_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix, middle = F.substring(whole, F.lit(1), low), F.substring(whole, low + 1, high - low)
    suffix = F.substring(whole, high + 1, F.length(whole))
    output = (F.when(form == "plain", whole)
              .when(form == "psm", F.concat(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
              .otherwise(F.concat(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)))
    return F.struct(places["units"].alias("units"), form.alias("form"),
                    F.when(form != "plain", places["low"]).alias("prefix_chars"),
                    F.when(form != "plain", places["high"] - places["low"]).alias("middle_chars"),
                    output.alias("output"))


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made an output from."""
    prefix_mark, suffix_mark, middle_mark = marks

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, middle_mark, -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(prefix_mark, suffix_mark), middle, between(suffix_mark, middle_mark)))
            .otherwise(F.concat(between(prefix_mark, middle_mark), middle, between(suffix_mark, prefix_mark))))
