"""Best-two-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.pieces import PATTERN, PieceEncoder, encode_with_added, read_ranks
from verilake.llm.staging import run_folder, written
from verilake.llm.words import SHORT_SLICE_BYTES, slices, text_of, within

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"
GROUP_PIECES = 100_000


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and its offset there; lengths are between 1 and ``capacity``.

    A bin is filled greedily, the longest item that fits first. Then its shortest item gives
    way to two unpacked ones that together leave a smaller gap, if there are such two.
    """
    order = np.argsort(lengths, kind="stable").tolist()
    bounds = np.searchsorted(lengths[order], np.arange(capacity + 2)).tolist()
    stock = [order[a:b] for a, b in zip(bounds, bounds[1:])]
    # Bit n of ``have`` tells that an item of length n is left; ``mirror`` has the same bits from the other end.
    have = sum(1 << n for n, items in enumerate(stock) if items)
    mirror = sum(1 << (capacity - n) for n, items in enumerate(stock) if items)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)

    def take(n: int) -> int:
        nonlocal have, mirror
        item = stock[n].pop()
        if not stock[n]:
            have ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return item

    def put_back(n: int, item: int) -> None:
        nonlocal have, mirror
        if not stock[n]:
            have ^= 1 << n
            mirror ^= 1 << (capacity - n)
        stock[n].append(item)

    def two_for(room: int, least: int) -> tuple[int, int] | None:
        """Two lengths in stock with the greatest sum of at most ``room`` and over ``least``."""
        for total in range(room, least, -1):
            first = have & (mirror >> (capacity - total)) & ((1 << total) - 1)
            if total % 2 == 0 and first >> (total // 2) & 1 and len(stock[total // 2]) < 2:
                first ^= 1 << (total // 2)
            if first:
                n = first.bit_length() - 1
                return n, total - n
        return None

    number = 0
    while have:
        content, gap = [], capacity
        while fits := have & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            content.append((n, take(n)))
            gap -= n
        if gap and (pair := two_for(gap + content[-1][0], content[-1][0])):
            smallest = content.pop()
            content += [(n, take(n)) for n in pair]
            put_back(*smallest)
        at = 0
        for n, item in content:
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def token_pieces(documents: DataFrame, ranks_path: str, capacity: int, end_id: int = 0,
                 added: Mapping[str, int] | None = None) -> DataFrame:
    """The documents' ids, ended by ``end_id``, as pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32.

    Only longer documents are cut. All their pieces are full but the first, which takes what is over.
    Where a text spells out one of the ``added`` tokens, it gets that token's id.
    """
    tokens = {token.encode(): number for token, number in (added or {}).items()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        encoder = PieceEncoder(lambda pieces: [np.array(encoding.encode_ordinary(piece.decode()), dtype="<u4").tobytes()
                                               for piece in pieces])
        end = np.uint32(end_id).tobytes()
        for batch in slices(batches, limit=SHORT_SLICE_BYTES):
            ids, rows = encode_with_added(encoder, text_of(batch["text"]), tokens)
            sizes = np.diff(rows) + 1
            counts = -(-sizes // capacity)
            doc, piece = np.repeat(np.arange(len(sizes)), counts), within(counts)
            first = sizes - (counts - 1) * capacity
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[doc], capacity)
            coded, last = ids.tobytes(), piece == counts[doc] - 1
            crc = [zlib.crc32(end, zlib.crc32(coded[4 * a:4 * b - 4])) if z else zlib.crc32(coded[4 * a:4 * b])
                   for a, b, z in zip((rows[doc] + start).tolist(), (rows[doc] + start + length).tolist(), last.tolist())]
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(doc)), "piece": piece.astype(np.int32),
                                   "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64())})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)


def best_fit_packing(documents: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0,
                     group_pieces: int = GROUP_PIECES, added: Mapping[str, int] | None = None) -> DataFrame:
    """All documents packed into as few sequences of at most ``capacity`` tokens as the method finds.

    One row per piece of a document: where it begins among the document's ids (``start``), its
    length, the checksum of its ids, its sequence and its offset there. Sequences have no gaps.

    Spark deals the pieces evenly into groups of about ``group_pieces``, each packed by one task;
    a group wastes at most part of its last few sequences. ``documents`` needs doc_id and text;
    other columns are ignored. A null or empty text is a document of the end id alone. Repeated
    rows are packed as often as they occur, and a null doc_id stays null. ``added`` holds tokens outside
    the ranks, such as a vocabulary's special ones, which texts may spell out.
    """
    spark = documents.sparkSession
    pieces = written(token_pieces(documents, ranks_path, capacity, end_id, added), run_folder(spark, "packing"))
    groups = -(-pieces.count() // group_pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            bins, offsets = pack(table["length"].to_numpy(), capacity)
            bins += TaskContext.get().partitionId() << 32
            yield from table.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets)).to_batches()

    return pieces.repartition(max(1, groups)).mapInArrow(run, SCHEMA)
