"""Byte-level BPE encoding and decoding with DuckDB's recursive queries inside Spark tasks.

Encoding: each distinct piece of a slice becomes rows of (word, position, token). A recursive
query joins neighbouring tokens with the merge table and contracts, in every word at once,
the leftmost pair of least rank, until no word has a pair left. Decoding joins the ids with
the vocabulary and puts their bytes together by an ordered aggregation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.pieces import PieceEncoder, read_ranks
from verilake.llm.words import slices, text_of, within

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
_TABLE_MEMORY = "400MB"
_LONG_PIECE = 64

# A letter's key is its word's number times 2^32 plus its place. One step finds the best pair of
# every word (least rank, then leftmost), puts the new token in its place and moves up what follows.
ENCODE_SQL = """
WITH RECURSIVE state AS (
    SELECT key, token, TRUE AS live FROM letters
    UNION ALL
    (WITH neighbours AS (
        SELECT key, token, lead(token) OVER (ORDER BY key) AS follower, lead(key) OVER (ORDER BY key) AS next_key
        FROM state WHERE live
    ), best AS (
        SELECT key >> 32 AS word, min((merged::BIGINT << 32) + (key & 4294967295)) AS pick
        FROM neighbours JOIN merges ON pair = (token::BIGINT << 32) + follower
        WHERE next_key = key + 1 GROUP BY ALL
    ), placed AS (
        SELECT key, token, pick >> 32 AS merged, (key & 4294967295) - (pick & 4294967295) AS distance
        FROM state LEFT JOIN best ON word = key >> 32 WHERE live
    )
    SELECT CASE WHEN distance > 0 THEN key - 1 ELSE key END,
           CASE WHEN distance = 0 THEN merged::INTEGER ELSE token END, merged IS NOT NULL
    FROM placed WHERE distance IS DISTINCT FROM 1)
)
SELECT (key >> 32)::INTEGER AS word, token FROM state WHERE NOT live ORDER BY key
"""

# For long words, such as a line of dashes, one step contracts all occurrences of a word's best pair
# where that gives what contracting them one by one would: ``steady`` says that no pair with the new
# token ranks below it. Overlapping occurrences alternate.
ENCODE_LONG_SQL = """
WITH RECURSIVE state AS (
    SELECT word, place, token, 0 AS step FROM letters
    UNION ALL
    (WITH pairs AS (
        SELECT word, place, token, step, lead(token) OVER (PARTITION BY word ORDER BY place) AS follower FROM state
    ), ranked AS (
        SELECT p.word, p.place, p.token, p.step, m.merged, m.steady, min(m.merged) OVER (PARTITION BY p.word) AS best
        FROM pairs p LEFT JOIN merges m ON m.pair = (p.token::BIGINT << 32) + p.follower
    ), hits AS (
        SELECT *, coalesce(merged = best, FALSE) AS hit,
               count(*) FILTER (merged IS DISTINCT FROM best) OVER (PARTITION BY word ORDER BY place) AS run,
               count(*) FILTER (merged = best) OVER (PARTITION BY word ORDER BY place) AS nth
        FROM ranked WHERE best IS NOT NULL
    ), chosen AS (
        SELECT word, place, token, step, merged,
               hit AND CASE WHEN steady THEN (nth - min(nth) FILTER (hit) OVER (PARTITION BY word, run)) % 2 = 0
                            ELSE nth = 1 END AS taken
        FROM hits
    ), joined AS (
        SELECT *, lag(taken, 1, FALSE) OVER (PARTITION BY word ORDER BY place) AS consumed FROM chosen
    )
    SELECT word, place, CASE WHEN taken THEN merged ELSE token END, step + 1 FROM joined WHERE NOT consumed)
)
SELECT word, token FROM state
QUALIFY step = max(step) OVER (PARTITION BY word)
ORDER BY word, place
"""

DECODE_SQL = """
SELECT doc, string_agg(text, '' ORDER BY place) AS text
FROM ids JOIN vocabulary USING (token) GROUP BY doc
"""


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every way to make a token of two others: ``pair`` holds both ids, ``merged`` the token's id, which is its rank."""
    pairs, merged, restless = [], [], set()
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append((left << 32) + right)
                merged.append(rank)
                restless.update(part for part in (left, right) if part > rank)
    return pa.table({"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int32()),
                     "steady": [token not in restless for token in merged]})


class Codec:
    """One vocabulary in a DuckDB database of the task's own process."""

    def __init__(self, ranks: dict[bytes, int]):
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": _TABLE_MEMORY})
        self._db.register("merge_rows", merge_table(ranks))
        self._db.execute("CREATE TABLE merges AS FROM merge_rows")
        self._db.register("token_rows", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                                  "text": [token.decode("latin-1") for token in ranks]}))
        self._db.execute("CREATE TABLE vocabulary AS FROM token_rows")
        self._single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._whole = {token: np.uint32(rank).tobytes() for token, rank in ranks.items()}

    @functools.cached_property
    def _tokens(self) -> ahocorasick.Automaton:
        """Finds every token of two bytes or more in a text, with its length."""
        found = ahocorasick.Automaton()
        for token in self._whole:
            if len(token) > 1:
                found.add_word(token.decode("latin-1"), len(token))
        found.make_automaton()
        return found

    def _apart(self, piece: bytes) -> list[bytes]:
        """The piece cut at every place that lies within no token: nothing merges across it."""
        covered = np.zeros(len(piece) + 1, dtype=np.int64)
        for last, size in self._tokens.iter(piece.decode("latin-1")):
            covered[last - size + 2] += 1
            covered[last + 1] -= 1
        cuts = [0, *(np.flatnonzero(np.cumsum(covered)[1:len(piece)] == 0) + 1).tolist(), len(piece)]
        return [piece[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as little-endian 32-bit integers."""
        parts = [self._apart(piece) if len(piece) > _LONG_PIECE else [piece] for piece in pieces]
        distinct = list(dict.fromkeys(part for own in parts for part in own))
        ids = dict(zip(distinct, self._merge(distinct)))
        return [b"".join(ids[part] for part in own) for own in parts]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces that are merged whole; one that is a token itself needs no merging."""
        done = [self._whole.get(piece) for piece in pieces]
        todo = [i for i, ids in enumerate(done) if ids is None]
        for sql, part in ((ENCODE_SQL, [i for i in todo if len(pieces[i]) <= _LONG_PIECE]),
                          (ENCODE_LONG_SQL, [i for i in todo if len(pieces[i]) > _LONG_PIECE])):
            if not part:
                continue
            sizes = np.array([len(pieces[i]) for i in part])
            word, place = np.repeat(np.arange(len(part), dtype=np.int64), sizes), within(sizes)
            letters = np.frombuffer(b"".join(pieces[i] for i in part), dtype=np.uint8)
            self._db.register("letters", pa.table({"key": (word << 32) + place, "word": word.astype(np.int32),
                                                   "place": place.astype(np.int32), "token": self._single[letters]}))
            found = self._db.execute(sql).fetchnumpy()
            bounds = np.searchsorted(found["word"], np.arange(len(part) + 1)) * 4
            ids = np.asarray(found["token"]).astype("<u4").tobytes()
            for i, a, b in zip(part, bounds, bounds[1:]):
                done[i] = ids[a:b]
        return done

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> list[bytes]:
        """The bytes that each row's ids stand for."""
        sizes = np.diff(rows)
        out = [b""] * len(sizes)
        self._db.register("ids", pa.table({"doc": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                                           "place": np.arange(len(ids), dtype=np.int64), "token": ids.astype(np.int32)}))
        found = self._db.execute(DECODE_SQL).fetchall()
        for doc, text in found:
            out[doc] = text.encode("latin-1")
        return out


def encode_and_decode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text decoded from them.

    ``documents`` needs doc_id and text; other columns are ignored. A null text counts as empty
    (no tokens). Repeated rows give repeated results, and a null doc_id stays null. Texts are
    encoded whole and without special tokens. ``ranks_path`` is a vocabulary file that every
    executor can read; the ids are its ranks.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(read_ranks(ranks_path))
        encoder = PieceEncoder(codec.encode)
        for batch in slices(batches):
            ids, rows = encoder.ids(text_of(batch["text"]))
            coded = ids.tobytes()
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": np.diff(rows),
                "ids_sha256": [hashlib.sha256(coded[4 * a:4 * b]).hexdigest() for a, b in zip(rows, rows[1:])],
                "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in codec.decode(ids, rows)]})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
