"""Removing repeated byte strings by a radix sort of suffixes, limited to the string's length.

Only suffixes that agree through the whole threshold matter, so they are sorted by a few wide
digits, most significant first, and a suffix leaves as soon as it is alone. The first digit is
half a threshold long. It is read at one place in each window, the least hash among its
candidates, which all copies of the window choose alike; neighbouring suffixes that choose one
place move as one row. The second digit is all their text, and the last passes take the
suffixes that still differ somewhere one by one, through the threshold. The groups that are left are exactly the
repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.repeats import WINDOW_SLICE_BYTES, Spans, group_windows, repeated_windows, span_arrays
from verilake.llm.words import RangeHashes, Text, covered, mix, segment_sums, slices, text_of

SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_TOP = np.uint64(0xFFFFFFFF00000000)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64), np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key among each ``width`` neighbours, from running minima of blocks."""
    n = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def find_spans(text: Text, window: int) -> Spans:
    """Suffixes grouped by the place where they read their first digit."""
    n, digit = int(text.bounds[-1]), window // 2
    none = np.zeros(0, dtype=np.int64)
    if n < window:
        return Spans(none.view(np.uint64), none.view(np.uint64), none, none, none)
    sizes = np.diff(text.bounds)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    ranges = RangeHashes(_BYTES[text.data[:n]])
    place = np.arange(n - digit + 1)
    digits = ranges.of(place, place + digit)
    least = sliding_least((digits & _TOP) | place.astype(np.uint64), window - digit + 1)
    at = (least & ~_TOP).astype(np.int64)
    first, size = group_windows(at, row, row[:len(at)] == row[window - 1:])
    # A window that ends in its own row: compare the row of its first and last byte; empty rows have none.
    return Spans(digits[at[first]], ranges.of(first, first + size + window - 1), row[first],
                 first - text.bounds[row[first]], size)


def window_hashes(text: Text, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = int(text.bounds[-1])
    start = np.arange(n)
    end = np.minimum(start + window, n)
    values = _BYTES[text.data[:n]]
    return (RangeHashes(values).of(start, end), RangeHashes(mix(values, _TOP), 0xD6E8FEB86659FD93).of(start, end),
            text.bounds)


def repeated_bytes(documents: DataFrame, window: int = 400, keep_first: bool = False) -> DataFrame:
    """The texts, other columns as ``row``, and the ``spans`` of places where a repeated string of ``window`` bytes starts.

    With ``keep_first`` only strings that also start in a document with a smaller id count.
    """
    return repeated_windows(documents, partial(find_spans, window=window), partial(window_hashes, window=window),
                            later_only=keep_first, job="suffix_dedup")


def removal_mask(text: Text, spans: pa.Array, window: int) -> np.ndarray:
    """Marks the bytes of a slice that lie in a repeated string."""
    row, place, size = span_arrays(spans)
    at = text.bounds[row] + place
    return covered(at, at + size + window - 1, int(text.bounds[-1]))


def remove_repeated_bytes(documents: DataFrame, window: int = 400) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (maximal removed runs) and the remaining bytes with their digest.

    A byte of a text's UTF-8 form goes if a string of ``window`` bytes covers it that also starts
    anywhere else, the same document included. Strings are judged on the input and don't cross
    documents. ``documents`` needs doc_id and text; other columns are ignored. A null text is
    empty. Repeated rows count as different places, so copies of at least ``window`` bytes go
    whole. A null doc_id stays null. ``kept`` is binary, as a cut may split a character.
    """
    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=WINDOW_SLICE_BYTES):
            text = text_of(batch["text"])
            gone = removal_mask(text, batch["spans"], window)
            begins = gone.copy()
            inner = np.ones(len(gone) + 1, dtype=bool)
            inner[text.bounds] = False
            begins[1:] &= ~(gone[:-1] & inner[1:-1])
            kept = text.data[:len(gone)][~gone]
            bounds = np.append(0, np.cumsum(~gone))[text.bounds]
            texts = [kept[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": np.diff(text.bounds),
                                   "n_removed": segment_sums(gone, text.bounds), "n_spans": segment_sums(begins, text.bounds),
                                   "kept_sha256": [hashlib.sha256(kept_text).hexdigest() for kept_text in texts],
                                   "kept": pa.array(texts, pa.binary())})

    return repeated_bytes(documents, window).select(F.col("row.doc_id").cast("long").alias("doc_id"), "text", "spans").mapInArrow(results, SCHEMA + ", kept binary")


def cut_repeated_bytes(documents: DataFrame, window: int = 400, keep_first: bool = True) -> DataFrame:
    """``documents`` with repeated strings taken out of ``text`` and n_chars, if there, set to its new length.

    Works as ``remove_repeated_bytes``, but the document with the least id keeps its copy unless ``keep_first`` is
    off, so no passage leaves the corpus altogether. A null id counts as the greatest. A character that a cut splits goes whole. All other columns stay as they are.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=WINDOW_SLICE_BYTES):
            text = text_of(batch["text"])
            kept = ~removal_mask(text, batch["spans"], window)
            texts = [text.data[a:b][kept[a:b]].tobytes().decode(errors="ignore") for a, b in zip(text.bounds, text.bounds[1:])]
            yield pa.record_batch({"row": batch["row"], "text": pa.array(texts, pa.string())})

    found = repeated_bytes(documents, window, keep_first)
    row = found.schema["row"].dataType.simpleString()
    shorter = found.mapInArrow(cut, f"row {row}, text string").select("row.*", "text")
    if "n_chars" in documents.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return shorter.select(documents.columns)
