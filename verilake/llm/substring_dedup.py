"""Removing repeated word sequences, found by recompression.

Recompression rewrites a word sequence in rounds. Each round first names runs of one symbol,
then pairs of neighbours, chosen by the symbols alone; names are hashes of what they stand for,
so they agree across all tasks. Equal passages are thereby rewritten alike but for a symbol or
two at either end. A last naming joins every three neighbours, and each window of words holds
such a name that all its copies share. Spark rounds over these names reveal the repeats and verify them (see ``repeats``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.repeats import Spans, group_windows, repeated_windows, span_arrays
from verilake.llm.words import RangeHashes, Text, covered, gathered, hashes, mix, slices, text_of, words_of

SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"
ROUNDS, NEIGHBOURS = 1, 3
_TOP = np.uint64(0xFFFFFFFF00000000)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_RUN, _PAIR = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def _round(symbols: np.ndarray, fresh: np.ndarray, left: np.ndarray, right: np.ndarray,
           number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One round: runs, then pairs, get names. ``fresh`` marks each document's first symbol.

    ``left`` and ``right`` bound, for each window, the symbols that any copy of the window has
    too. A symbol at the window's edge may merge with one outside, so it leaves these bounds.
    """
    with np.errstate(over="ignore"):
        head = fresh.copy()
        head[1:] |= symbols[1:] != symbols[:-1]
        run, at = np.cumsum(head) - 1, np.flatnonzero(head)
        length = np.diff(np.append(at, len(symbols))).astype(np.uint64)
        symbols, fresh = np.where(length > 1, mix(symbols[at], length * _RUN), symbols[at]), fresh[at]
        left, right = run[np.minimum(left, len(run) - 1)] + 1, np.where(right > 0, run[right - 1], 0)

        opens = np.append((mix(symbols, _PAIR + np.uint64(number)) & np.uint64(1)).astype(bool), False)
        joined = np.zeros(len(symbols) + 1, dtype=bool)
        joined[1:-1] = opens[:-2] & ~opens[1:-1] & ~fresh[1:]
        left = left + ~opens[np.minimum(left, len(symbols))]
        right = right - (opens[np.maximum(right, 1) - 1] & (right > 0))
        name = np.cumsum(~joined) - 1
        left = name[np.minimum(left, len(symbols))]
        right = np.where(right > 0, name[np.maximum(right, 1) - 1] + 1, 0)
        at = np.flatnonzero(~joined[:-1])
        paired = joined[at + 1]
        symbols = np.where(paired, mix(symbols[at], mix(symbols[np.minimum(at + 1, len(symbols) - 1)], _PAIR)), symbols[at])
        return symbols, fresh[at], left, right


def _names(symbols: np.ndarray) -> np.ndarray:
    """A name for each symbol together with the next two."""
    padded = np.append(symbols, np.zeros(NEIGHBOURS - 1, dtype=np.uint64))
    name = padded[:len(symbols)]
    for k in range(1, NEIGHBOURS):
        name = mix(name, padded[k:k + len(symbols)])
    return name


def _least(symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first place of the least name between the bounds, or -1 where they hold none."""
    right = right - NEIGHBOURS + 1
    keys = (mix(symbols, _RUN) & _TOP) | np.arange(len(symbols), dtype=np.uint64)
    best = np.full(len(left), _NONE)
    for k in range(int((right - left).max(initial=0))):
        at = left + k
        best = np.where(at < right, np.minimum(best, keys[np.minimum(at, len(keys) - 1)]), best)
    return np.where(best == _NONE, -1, (best & ~_TOP).astype(np.int64))


def find_spans(text: Text, window: int) -> Spans:
    """Windows grouped by the name that each shares with all its copies, from the last round that leaves it one."""
    words = words_of(text)
    values = hashes(text.data, words.starts, words.ends)
    counts = np.diff(words.rows)
    n = len(values)
    row = np.repeat(np.arange(len(counts)), counts)
    valid = np.arange(n) + window <= np.repeat(words.rows[1:], counts)
    start = np.flatnonzero(valid)
    if not len(start):
        return Spans(values[:0], values[:0], start, start, start)
    symbols, fresh = values, np.zeros(n, dtype=bool)
    fresh[words.rows[:-1][counts > 0]] = True
    left, right = start, start + window
    names = _names(symbols)
    anchor_at, anchor = _least(names, left, right), np.zeros(n, dtype=np.uint64)
    name = names[anchor_at]
    for number in range(1, ROUNDS + 1):
        symbols, fresh, left, right = _round(symbols, fresh, left, right, number)
        names = _names(symbols)
        at = _least(names, left, right)
        found = at >= 0
        name = np.where(found, names[at], name)
        anchor_at = np.where(found, at + number * n, anchor_at)
    anchor[start] = name
    spread = np.full(n, -1, dtype=np.int64)
    spread[start] = anchor_at
    first, size = group_windows(spread, row, valid)
    return Spans(anchor[first], RangeHashes(values).of(first, first + size + window - 1), row[first],
                 first - words.rows[row[first]], size)


def window_hashes(text: Text, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = words_of(text)
    values = hashes(text.data, words.starts, words.ends)
    start = np.arange(len(values))
    end = np.minimum(start + window, len(values))
    return (RangeHashes(values).of(start, end), RangeHashes(mix(values, _PAIR), 0xD6E8FEB86659FD93).of(start, end),
            words.rows)


def remove_repeated_words(documents: DataFrame, window: int = 13) -> DataFrame:
    """Per document: n_words, n_removed, the kept words' digest, and the ``kept_text`` itself.

    A word goes if it lies in a window of ``window`` words whose sequence also starts in a
    document with a smaller doc_id. Windows are judged on the input, not on what is left. Kept
    words are joined by one space. ``documents`` needs doc_id and text; other columns are
    ignored. Null and empty texts have no words. Rows with the same doc_id don't remove each
    other's words; a null doc_id counts as larger than all others and is returned as null.
    """
    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = text_of(batch["text"])
            words = words_of(text)
            row, place, size = span_arrays(batch["spans"])
            at = words.rows[row] + place
            keep = ~covered(at, at + size + window - 1, len(words.starts))
            starts, ends = words.starts[keep], words.ends[keep]
            kept = gathered(text.data, starts, ends + 1)
            stops = np.append(0, np.cumsum(ends - starts + 1))
            kept[stops[1:] - 1] = 32
            bounds = stops[np.append(0, np.cumsum(keep))[words.rows]]
            texts = [kept[a:max(a, b - 1)].tobytes() for a, b in zip(bounds, bounds[1:])]
            total = np.append(0, np.cumsum(~keep))[words.rows]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": np.diff(words.rows), "n_removed": np.diff(total),
                                   "kept_sha256": [hashlib.sha256(kept_text).hexdigest() for kept_text in texts],
                                   "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    found = repeated_windows(documents, partial(find_spans, window=window), partial(window_hashes, window=window),
                             later_only=True, job="substring_dedup")
    return found.select(F.col("row.doc_id").cast("long").alias("doc_id"), "text", "spans").mapInArrow(results, SCHEMA + ", kept_text string")
