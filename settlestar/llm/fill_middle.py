"""Rearranging texts so that a model learns to fill in a missing middle.

Each text is cut between lines into prefix, middle and suffix, and its parts are put
in another order behind marks. All texts of a batch move at once: where a part
begins, its displacement is entered in an array of differences; the running sum
says how far each byte moves, and one scatter writes the new texts. A gather along
the opposite displacements restores them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKS = ("<P>", "<S>", "<M>")
"""What stands before the prefix, the suffix and the middle."""
TOGETHER = 1 << 24
"""About so many bytes of texts are rearranged at a time; a longer text is by itself."""
STEP = 1 << 18
"""Displacements are summed for so many bytes at a time."""


def _moves(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For stretches of ``size`` bytes, where each byte moves to; ``shifts`` hold from ``starts`` on."""
    changes, moved = np.diff(shifts, prepend=0), 0
    for a in range(0, size, STEP):
        b = min(a + STEP, size)
        differences = np.zeros(b - a, np.int64)
        first, last = np.searchsorted(starts, (a, b))
        np.add.at(differences, starts[first:last] - a, changes[first:last])
        differences[0] += moved
        displaced = np.cumsum(differences)
        moved = displaced[-1]
        yield slice(a, b), np.arange(a, b) + displaced


def _finds(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Where a mark begins, also across the ends of texts."""
    at = np.flatnonzero(data[: max(0, len(data) - len(mark) + 1)] == mark[0])
    for n, byte in enumerate(mark[1:], 1):
        at = at[data[at + n] == byte]
    return at


def _texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first and last row, their bytes, and where each text begins and the last ends."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + TOGETHER, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points between each start and end, both where a character begins."""
    first = np.append((data & 0xC0) != 0x80, False)
    counts = np.add.reduceat(first, np.column_stack([starts, ends]).ravel(), dtype=np.int64)[::2]
    return np.where(ends > starts, counts, 0)


_FILLED = pa.schema([("id", pa.int64()), ("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _rearranged(marks: list[bytes], rate: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.column_stack([batch.column(k).to_numpy() for k in range(2, 6)])
            for i, j, data, offsets in _texts(batch.column(1)):
                begin, end, draw = offsets[:-1], offsets[1:], draws[i:j]
                breaks = np.flatnonzero(data == ord("\n")) + 1
                before, upto = np.searchsorted(breaks, begin, "right"), np.searchsorted(breaks, end, "right")
                closed = np.zeros(j - i, bool)
                closed[upto > before] = breaks[upto[upto > before] - 1] == end[upto > before]
                units = upto - before + ((end > begin) & ~closed)
                cuts = np.sort(draw[:, :2] % (units + 1)[:, None], axis=1)
                # After no unit lies the text's beginning; a last line may lack its break.
                places = np.append(breaks, 0)[np.minimum(before[:, None] + cuts - 1, len(breaks))] if len(breaks) else cuts * 0
                cut = np.where(cuts == 0, begin[:, None], np.where(cuts > (upto - before)[:, None], end[:, None], places))
                plain = (end == begin) | (draw[:, 2] % 100 >= rate)
                for mark in marks:
                    at = _finds(data, mark)
                    owner = np.searchsorted(offsets, at, "right") - 1
                    plain[owner[at + len(mark) <= end[owner]]] = True
                spm = draw[:, 3] % 100 < suffix_first
                # Parts in the order of the text; their places follow from the order of the form.
                starts = np.column_stack([begin, cut])
                sizes = np.column_stack([cut[:, 0] - begin, cut[:, 1] - cut[:, 0], end - cut[:, 1]])
                p, s, m = (len(mark) for mark in marks)
                made = np.concatenate([[0], np.cumsum(end - begin + np.where(plain, 0, p + s + m))])
                prefix = made[:-1] + p + np.where(spm, s + sizes[:, 2], 0)
                suffix = made[:-1] + s + np.where(spm, 0, p + sizes[:, 0])
                middle = made[:-1] + p + s + m + sizes[:, 0] + sizes[:, 2]
                to = np.where(plain[:, None], starts + (made[:-1] - begin)[:, None], np.column_stack([prefix, middle, suffix]))
                out = np.empty(made[-1], np.uint8)
                for part, moved in _moves(starts.ravel(), (to - starts).ravel(), len(data)):
                    out[moved] = data[part]
                for mark, at in zip(marks, (prefix, suffix, middle), strict=True):
                    out[(at[~plain] - len(mark))[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
                lengths = (pa.array(_characters(data, starts[:, k], starts[:, k] + sizes[:, k]), mask=plain) for k in (0, 1))
                form = pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(units), form, *lengths, _strings(out, made)], schema=_FILLED)

    return run


def _checked(marks: tuple[str, str, str]) -> list[bytes]:
    """The marks as bytes. As none holds another's first character further on, no part of a text can complete one."""
    coded = [m.encode() for m in marks]
    if len(set(coded)) < 3 or not all(coded) or any(m[0] in other[1:] for m in coded for other in coded):
        raise ValueError(f"marks must differ, and their first characters must not occur later in any: {marks}")
    return coded


def fill_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 100, suffix_first: int = 50, seed: int = 7, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of those with the suffix in front.

    Returns ``id_col``, ``units`` (lines in the text), ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars`` and ``middle_chars`` (code points, null if plain) and
    ``output``. Texts that are empty, null or hold a mark stay plain. The same id and
    seed always give the same cuts; rows without an id are drawn alike.
    """
    coded = _checked(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *draws)
    made = rows.mapInArrow(_rearranged(coded, rate, suffix_first), "id long, units long, form string, prefix_chars long, middle_chars long, output string")
    return made.withColumnRenamed("id", id_col)


def _restored(marks: list[bytes], form_at: int, output_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array(batch.column(form_at).to_pylist(), object)
            for i, j, data, offsets in _texts(batch.column(output_at)):
                form = forms[i:j]
                moved = (form == "psm") | (form == "spm")
                marked = []
                for mark in marks:
                    at = _finds(data, mark)
                    marked.append(at[moved[np.searchsorted(offsets, at, "right") - 1]])
                (prefix, suffix, middle), end = marked, offsets[1:][moved]
                p, s, m = (len(mark) for mark in marks)
                spm = form[moved] == "spm"
                begins = np.column_stack([prefix + p, middle + m, suffix + s])
                sizes = np.column_stack([np.where(spm, middle, suffix), end, np.where(spm, prefix, middle)]) - begins
                source = np.column_stack([offsets[:-1]] * 3)
                length = np.column_stack([np.diff(offsets), np.zeros((j - i, 2), np.int64)])
                source[moved], length[moved] = begins, sizes
                made = np.concatenate([[0], np.cumsum(length.sum(axis=1))])
                starts = made[:-1, None] + np.cumsum(length, axis=1) - length
                text = np.empty(made[-1], np.uint8)
                for part, came in _moves(starts.ravel(), (source - starts).ravel(), len(text)):
                    text[part] = data[came]
                columns = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*columns.columns, _strings(text, made)], [*columns.schema.names, "restored"])

    return run


def restore(rows: DataFrame, form_col: str = "form", output_col: str = "output", marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``restored``, the original text, to rows with a form and an output of ``fill_middle``.

    An earlier column ``restored`` is replaced. A null output is restored as an empty text.
    """
    rows = rows.drop("restored")
    schema = T.StructType([*rows.schema.fields, T.StructField("restored", T.StringType())])
    return rows.mapInArrow(_restored(_checked(marks), rows.columns.index(form_col), rows.columns.index(output_col)), schema)
