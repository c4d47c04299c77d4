"""Finding every repeated window of a corpus from a sparse set of anchors.

A window is a fixed number of units (words or bytes) of one document. A caller picks for each
window an anchor inside it by a rule that looks at the window alone, so equal windows pick
equal anchors. Neighbouring windows with one anchor travel as one row, a span:

``anchor``  hash of the anchor's content
``content`` hash of all the span's text, its length included
``doc_id``, ``tag``  the document; the tag, a hash of its text, tells rows with one id apart
``place``, ``size``  the first window and the number of windows

A first shuffle deals spans by anchor. An anchor met once has no repeated windows. Spans with
equal content settle all their windows together. What is left, spans that agree only in
part, is compared window by window in a second shuffle.

Before each shuffle, a task compares what it holds. Rows that this settles go on under a
random key, and only one of them is compared with other tasks' rows, so a passage that a
third of all documents share reaches a task of the next stage once for each slice of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verilake.llm.staging import broadcast_if_small, run_folder, written
from verilake.llm.words import Text, mix, signed, slices, text_of, within

OPEN, REPEATED, SETTLED = 0, 1, 2
# Each unit of text takes some 200 bytes of arrays while its windows are hashed and compared, so slices are short.
WINDOW_SLICE_BYTES = 1 << 19
SPAN_SCHEMA = "key long, content long, doc_id long, tag int, extent long"
# A row's first window, number of windows and state share one number.
_SIZE_BITS, _STATE_BITS = 24, 2


class Spans(NamedTuple):
    """Spans of one slice; ``row`` is the document's number in the slice."""

    anchor: np.ndarray
    content: np.ndarray
    row: np.ndarray
    place: np.ndarray
    size: np.ndarray


def group_windows(anchor_at: np.ndarray, row: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run of valid windows with one anchor in one document."""
    at = np.flatnonzero(valid)
    if not len(at):
        return at, at
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) != 1) | (np.diff(anchor_at[at]) != 0) | (np.diff(row[at]) != 0)
    first = np.flatnonzero(begins)
    return at[first], np.diff(np.append(first, len(at)))


def _identified(documents: DataFrame) -> DataFrame:
    """doc_id, tag, text and all columns but the text as ``row``; a null id sorts last, a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    others = [column for column in documents.columns if column != "text"]
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                            F.hash(text).alias("tag"), text.alias("text"), F.struct(*others).alias("row"))


def _rows(spans: Spans, doc_id: np.ndarray, tag: np.ndarray, later_only: bool) -> pa.RecordBatch:
    """The spans of a slice as rows, those settled within the slice marked."""
    doc, marks = doc_id[spans.row], tag[spans.row]
    unique = mix(mix(doc.view(np.uint64), marks.astype(np.uint64)), spans.place.astype(np.uint64)).view(np.int64)
    rank = doc if later_only else unique
    order = np.lexsort((rank, spans.content, spans.anchor))
    anchor, content, ranked = spans.anchor[order], spans.content[order], rank[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    first = np.flatnonzero(fresh)
    counts = np.diff(np.append(first, len(order)))
    state = np.empty(len(order), dtype=np.int8)
    if later_only:
        state[order] = np.where(ranked > np.repeat(ranked[first], counts), SETTLED, OPEN)
    else:
        state[order] = np.where(fresh, np.repeat(np.where(counts > 1, REPEATED, OPEN), counts), SETTLED)
    key = np.where(state == SETTLED, unique, spans.anchor.view(np.int64))
    extent = (((spans.place.astype(np.int64) << _SIZE_BITS) + spans.size) << _STATE_BITS) + state
    return pa.record_batch({"key": key, "content": signed(spans.content), "doc_id": doc, "tag": marks, "extent": extent})


def _settle(spans: DataFrame, later_only: bool) -> DataFrame:
    """Adds ``repeated`` (all windows of the span are) and ``partial`` (some may be, and it must be looked at closer)."""
    extent = F.shiftright("extent", _STATE_BITS)
    dealt = (spans.repartition(F.col("key")).withColumn("state", F.col("extent").bitwiseAND((1 << _STATE_BITS) - 1))
             .withColumn("place", F.shiftright(extent, _SIZE_BITS).cast("int"))
             .withColumn("size", extent.bitwiseAND((1 << _SIZE_BITS) - 1).cast("int"))
             .withColumn("rank", F.col("doc_id") if later_only else F.xxhash64("doc_id", "tag", "place")))
    same, near = Window.partitionBy("key", "content"), Window.partitionBy("key")
    first = F.col("rank") == F.min("rank").over(same)
    repeated = ~first if later_only else (F.count("*").over(same) > 1) | (F.max("state").over(same) > OPEN)
    settled = F.col("state") == SETTLED
    return (dealt.withColumn("repeated", settled | repeated).withColumn("first", first)
            .withColumn("partial", ~settled & F.col("first") & (F.min("content").over(near) != F.max("content").over(near)))
            .where("repeated or partial").select("doc_id", "tag", "place", "size", "repeated", "partial"))


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("place", "size")).alias("spans"))


def _touched(texts: DataFrame, spans: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents that have spans, or that have none, so that no other text is shuffled while their list is small."""
    return texts.join(broadcast_if_small(spans.select("doc_id", "tag").distinct()), ["doc_id", "tag"], how)


def span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first window and number of windows of every span in a column of lists; null is an empty list."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    place, size = (part.to_numpy(zero_copy_only=False) for part in column.flatten().flatten())
    return np.repeat(np.arange(len(column)), sizes), place, size


def span_rows(batches: Iterable[pa.RecordBatch], find_spans: Callable[[Text], Spans], later_only: bool) -> Iterator[pa.RecordBatch]:
    """All spans of the texts."""
    for batch in slices(batches, limit=WINDOW_SLICE_BYTES):
        yield _rows(find_spans(text_of(batch["text"])), batch["doc_id"].to_numpy(), batch["tag"].to_numpy(), later_only)


def window_rows(batches: Iterable[pa.RecordBatch], window_hashes: Callable[[Text], tuple[np.ndarray, np.ndarray, np.ndarray]],
                later_only: bool) -> Iterator[pa.RecordBatch]:
    """The windows of each text's ``spans``, one by one."""
    for batch in slices(batches, limit=WINDOW_SLICE_BYTES):
        row, place, size = span_arrays(batch["spans"])
        one, two, rows = window_hashes(text_of(batch["text"]))
        row, place = np.repeat(row, size), np.repeat(place, size) + within(size)
        at = rows[row] + place
        yield _rows(Spans(one[at], two[at], row, place, np.ones(len(at), dtype=np.int32)),
                    batch["doc_id"].to_numpy(), batch["tag"].to_numpy(), later_only)


def repeated_windows(documents: DataFrame, find_spans: Callable[[Text], Spans],
                     window_hashes: Callable[[Text], tuple[np.ndarray, np.ndarray, np.ndarray]],
                     later_only: bool, job: str) -> DataFrame:
    """The documents' text, their other columns as ``row``, and the ``spans`` of their repeated windows, as lists of (place, size).

    A window is repeated if an equal one starts in a document with a smaller id
    (``later_only``), or starts anywhere else. ``window_hashes`` gives two hashes of the window
    at each unit of a slice and the first unit of each row.
    """
    texts = _identified(documents)
    spans_of = partial(span_rows, find_spans=find_spans, later_only=later_only)
    windows_of = partial(window_rows, window_hashes=window_hashes, later_only=later_only)
    spans = written(_settle(texts.select("doc_id", "tag", "text").mapInArrow(spans_of, SPAN_SCHEMA), later_only),
                    run_folder(documents.sparkSession, job))
    unsettled = _touched(texts, spans.where("partial")).join(_by_document(spans.where("partial")), ["doc_id", "tag"])
    single = _settle(unsettled.select("doc_id", "tag", "text", "spans").mapInArrow(windows_of, SPAN_SCHEMA), later_only)
    found = written(spans.union(single).where("repeated").select("doc_id", "tag", "place", "size"),
                    run_folder(documents.sparkSession, job))
    touched = _touched(texts, found).join(_by_document(found), ["doc_id", "tag"]).select("row", "text", "spans")
    untouched = _touched(texts, found, "left_anti").withColumn("spans", F.lit(None).cast(touched.schema["spans"].dataType))
    return touched.union(untouched.select("row", "text", "spans"))
