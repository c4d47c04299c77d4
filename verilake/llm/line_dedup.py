"""Dropping lines that many documents share, such as menus, notices and signatures.

Each line is reduced to a hash of its key and the place where it stands. These rows, not the
texts, are cut into ranges of (hash, document) and sorted by hash, document and place, so a line
that a third of all documents hold spreads over as many tasks as its share needs. A task streams
its range once and counts a document when its first occurrence of a line comes by. A line at
either end of a range may go on in the next one; those few are settled by their counts from all
ranges. What goes back to a document is a compressed bitmap of the lines that it keeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.staging import broadcast_if_small, run_folder, written
from verilake.llm.words import Text, gathered, hashes, lowered, segment_sums, signed, slices, text_of, words_of

LINE_SCHEMA = "key long, doc_id long, tag int, place int"
# ``documents``: null for a line that enough documents hold; at the ends of a range, how many documents the row adds.
FOUND_SCHEMA = LINE_SCHEMA + ", documents int"
_FIELDS = ("key", "doc_id", "tag", "place")


class Lines(NamedTuple):
    """Byte bounds of every line of a slice without its line break, and ``rows``: the first line of each row, and the end."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def lines_of(text: Text) -> Lines:
    """The lines of every row, cut at each line feed; an empty row has one empty line."""
    breaks = np.flatnonzero(text.data[:text.bounds[-1]] == 10)
    counts = np.diff(np.searchsorted(breaks, text.bounds)) + 1
    return Lines(np.sort(np.concatenate([text.bounds[:-1], breaks + 1])), np.sort(np.concatenate([text.bounds[1:], breaks])),
                 np.append(0, np.cumsum(counts)))


def line_keys(text: Text, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lines that hold a word, and the hashes of their keys: outer white space gone, A to Z in lower case."""
    words = words_of(text)
    first, after = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    full = np.flatnonzero(after > first)
    return full, hashes(lowered(text.data), words.starts[first[full]], words.ends[after[full] - 1])


def shared_lines(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The lines of one sorted range that ``least`` documents hold, and those at its ends that may reach that number elsewhere.

    Only the lines of a key that has too few documents so far are held back.
    """
    held = [np.zeros(0, dtype=np.int64)] * 4
    first_key = last_key = None
    common: set[int] = set()

    def rows(columns: list[np.ndarray], documents: np.ndarray | None) -> pa.RecordBatch:
        counted = pa.nulls(len(columns[0]), pa.int32()) if documents is None else pa.array(documents.astype(np.int32))
        return pa.record_batch([pa.array(column, kind) for column, kind in
                                zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))] + [counted],
                               names=[*_FIELDS, "documents"])

    def firsts(columns: list[np.ndarray]) -> np.ndarray:
        """Marks a document's first occurrence of each key."""
        fresh = np.ones(len(columns[0]), dtype=bool)
        fresh[1:] = np.any([column[1:] != column[:-1] for column in columns[:3]], axis=0)
        return fresh

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.concatenate([old, batch[name].to_numpy()]) for old, name in zip(held, _FIELDS)]
        key = columns[0]
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(begins, len(key)))
        enough = np.add.reduceat(firsts(columns).astype(np.int64), begins) >= least
        enough |= np.isin(key[begins], list(common))
        first_key = key[0] if first_key is None else first_key
        last_key = key[-1]
        common = {int(k) for k, shared in ((first_key, first_key in common or (enough[0] and key[0] == first_key)),
                                           (last_key, enough[-1])) if shared}
        found = np.repeat(enough, sizes)
        yield rows([column[found] for column in columns], None)
        # The last key may go on in the next batch, and the first one in the range before this.
        waiting = ~found & ((key == last_key) | (key == first_key))
        if first_key != last_key:
            edge = waiting & (key == first_key)
            if edge.any():
                ended = [column[edge] for column in columns]
                yield rows(ended, firsts(ended))
            waiting &= key == last_key
        held = [column[waiting] for column in columns]
    if len(held[0]):
        yield rows(held, firsts(held))
    marks = np.array(sorted(common), dtype=np.int64)
    yield rows([marks, marks * 0, marks * 0, marks * 0 - 1], marks * 0 + least)


def line_bitmaps(documents: DataFrame, least_documents: int) -> DataFrame:
    """doc_id, tag and ``keep``, a compressed bitmap of kept lines, for each document that loses lines.

    ``documents`` has doc_id, tag and text, none of them null.
    """
    folder = run_folder(documents.sparkSession, "line_dedup")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = text_of(batch["text"])
            lines = lines_of(text)
            full, keys = line_keys(text, lines)
            row = np.searchsorted(lines.rows, full, side="right") - 1
            yield pa.record_batch({"key": signed(keys), "doc_id": batch["doc_id"].take(pa.array(row)),
                                   "tag": batch["tag"].take(pa.array(row)), "place": pa.array(full - lines.rows[row], pa.int32())})

    def bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for places in batch["places"]:
                places = places.values.to_numpy()
                bits = np.ones((places.max() // 8 + 1) * 8, dtype=bool)
                bits[places] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "tag": batch["tag"], "keep": pa.array(keep, pa.binary())})

    # Written first, as the ranges' bounds are sampled from these rows before they are dealt.
    lines = written(documents.mapInArrow(hashed, LINE_SCHEMA), f"{folder}/lines")
    found = written(lines.repartitionByRange("key", "doc_id", "tag").sortWithinPartitions(*_FIELDS)
                    .mapInArrow(lambda batches: shared_lines(batches, least_documents), FOUND_SCHEMA), f"{folder}/found")
    edges = found.where("documents is not null")
    # At most two keys for each range.
    common = edges.groupBy("key").agg(F.sum("documents").alias("total")).where(F.col("total") >= least_documents).select("key")
    dropped = found.where("documents is null").drop("documents").union(
        edges.where("place >= 0").drop("documents").join(broadcast_if_small(common), "key").select(*_FIELDS))
    return (dropped.groupBy("doc_id", "tag").agg(F.collect_list("place").alias("places"))
            .mapInArrow(bitmaps, "doc_id long, tag int, keep binary"))


def kept_lines(keep: pa.Array, lines: Lines) -> np.ndarray:
    """Marks the lines that the bitmaps keep. Lines past the end of a bitmap, and all lines without one, stay."""
    kept = np.ones(len(lines.starts), dtype=bool)
    for row, bitmap in enumerate(keep):
        if bitmap.is_valid:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), dtype=np.uint8))
            a, b = lines.rows[row], lines.rows[row + 1]
            dropped = np.flatnonzero(bits[:b - a] == 0)
            kept[a + dropped] = False
    return kept


def drop_common_lines(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and ``kept_text``, its other lines joined by line feeds.

    A line goes, in every document, if at least ``least_documents`` documents hold it. Lines are
    compared by their keys: without outer white space and with A to Z in lower case; a line
    of white space alone always stays. ``documents`` needs doc_id and text; other columns are
    ignored. A null or empty text is one empty line. Rows that agree in doc_id and text
    count as one document, and each is returned. A null doc_id is a value of its own and stays null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                             F.hash(text).alias("tag"), text.alias("text"), F.col("doc_id").cast("long").alias("id"))
    keep = written(line_bitmaps(texts.select("doc_id", "tag", "text"), least_documents),
                   run_folder(documents.sparkSession, "line_bitmaps"))

    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = text_of(batch["text"])
            lines = lines_of(text)
            kept = kept_lines(batch["keep"], lines)
            starts, ends = lines.starts[kept], lines.ends[kept]
            data = gathered(text.data, starts, ends + 1)
            stops = np.append(0, np.cumsum(ends - starts + 1))
            data[stops[1:] - 1] = 10
            left = segment_sums(kept, lines.rows)
            bounds = stops[np.append(0, np.cumsum(left))]
            texts = [data[a:max(a, b - 1)].tobytes() for a, b in zip(bounds, bounds[1:])]
            counts = np.diff(lines.rows)
            yield pa.record_batch({"doc_id": batch["id"], "n_lines": counts, "n_dropped": counts - left,
                                   "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    return (texts.join(broadcast_if_small(keep), ["doc_id", "tag"], "left").select("id", "text", "keep")
            .mapInArrow(results, "doc_id long, n_lines long, n_dropped long, kept_text string"))
