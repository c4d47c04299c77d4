"""Quality rules: base measures of a text, and a labelling of its lines as content or boilerplate.

The lines of a text are labelled together by a linear-chain conditional random field, so a
doubtful line follows its neighbours; Viterbi decoding finds the best labels. The share of
words in content lines decides whether the text stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.words import SHORT_SLICE_BYTES, RangeHashes, Text, covered, hashes, mix, segment_sums, slices, text_of, words_of

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double")
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS, REPEAT_PERCENT, REPEAT_WINDOW = 20, 30, 8
SAMPLE_DOCUMENTS = 1500
# Added to every line's score for content, as losing a good text costs more than keeping a bad one.
LEAN = 1.0
CONTENT_SHARE = 0.5


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_SYMBOL, _UPPER, _DIGIT = _table(SYMBOLS), _table(bytes(range(65, 91))), _table(b"0123456789")
_LOUD, _STOP = _table(b"!?"), _table(b".!?")


class Measures(NamedTuple):
    """Per row: the base measures. Per line with a word: its features, its words, and the row's first line (then the end)."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    features: np.ndarray
    line_words: np.ndarray
    lines: np.ndarray

    def base_failed(self) -> np.ndarray:
        return (self.n_words < LEAST_WORDS) | (100 * self.n_repeat_words > REPEAT_PERCENT * self.n_words)


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Marks each key that equals an earlier one."""
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def measure(text: Text) -> Measures:
    data, bounds = text.data[:text.bounds[-1]], text.bounds
    words = words_of(text)
    n_words = np.diff(words.rows)
    row = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    first_byte = (data & 0xC0) != 0x80
    chars = np.append(0, np.cumsum(first_byte))
    word_chars = np.append(0, np.cumsum(chars[words.ends] - chars[words.starts]))[words.rows]
    values = hashes(text.data, words.starts, words.ends)

    # Windows of words that occur twice or more in their row.
    start = np.flatnonzero(np.arange(len(values)) + REPEAT_WINDOW <= np.repeat(words.rows[1:], n_words))
    keys = mix(RangeHashes(values).of(start, start + REPEAT_WINDOW), row[start])
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    start = start[counts[which] > 1]
    repeated = covered(start, start + REPEAT_WINDOW, len(values))

    # Lines end at \n or with their row; only those with a word count.
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks + 1]))
    begins = begins[begins < len(data)]
    after = np.append(begins[1:], len(data))
    ends = after - (data[after - 1] == 10)
    word_at = np.searchsorted(words.starts, np.append(begins, len(data)))
    line_words = np.diff(word_at)
    full = line_words > 0
    begins, ends, first_word, line_words = begins[full], ends[full], word_at[:-1][full], line_words[full]
    line_row = np.searchsorted(bounds, begins, side="right") - 1
    dup = _seen_before(mix(hashes(text.data, begins, ends), line_row.astype(np.uint64)))
    lines = np.searchsorted(begins, bounds)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[data]))
        return (total[ends] - total[begins]) / np.maximum(ends - begins, 1)

    def word_share(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return (total[first_word + line_words] - total[first_word]) / line_words

    same = np.zeros(len(values), dtype=bool)
    same[1:] = values[1:] == values[:-1]
    symbolic = _SYMBOL[data[words.ends - 1]] if len(values) else same
    features = np.stack([
        np.ones(len(begins)), np.minimum(share(_SYMBOL) * 10, 3), np.minimum(share(_UPPER) * 3, 3), np.minimum(share(_DIGIT) * 3, 3),
        np.minimum(share(_LOUD) * 20, 3), word_share(symbolic), word_share(same), word_share(repeated), dup.astype(float),
        (line_words < 4).astype(float), _STOP[data[ends - 1]].astype(float),
    ], axis=1) if len(begins) else np.zeros((0, 11))
    return Measures(n_words, np.diff(word_chars), segment_sums(_SYMBOL[data], bounds),
                    np.diff(np.append(0, np.cumsum(dup))[lines]), np.diff(np.append(0, np.cumsum(repeated))[words.rows]),
                    features, line_words, lines)


class ChainField(NamedTuple):
    """A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

    weights: np.ndarray
    steps: np.ndarray

    def best(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The most likely labels of each sequence (Viterbi), all sequences side by side."""
        scores = features @ self.weights
        labels = np.zeros(len(features), dtype=np.int64)
        back = np.zeros((len(features), 2), dtype=np.int64)
        order, sizes = _longest_first(bounds)
        total = np.zeros((len(order), 2))
        for t in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -t))
            at = bounds[order[:active]] + t
            if t:
                paths = total[:active, :, None] + self.steps
                back[at] = paths.argmax(axis=1)
                total[:active] = paths.max(axis=1)
            total[:active] += scores[at]
        last = total.argmax(axis=1)
        for t in range(int(sizes.max(initial=0)) - 1, -1, -1):
            active = int(np.searchsorted(-sizes, -t))
            at = bounds[order[:active]] + t
            labels[at] = last[:active]
            last[:active] = back[at, last[:active]]
        return labels


def _longest_first(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    return order, sizes[order]


def fit_field(features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, rounds: int = 120) -> ChainField:
    """The field's weights by gradient ascent on the labels' likelihood, from forward and backward sums."""
    width = features.shape[1]
    weights, steps = np.zeros((width, 2)), np.zeros((2, 2))
    order, sizes = _longest_first(bounds)
    turns = [bounds[order[:int(np.searchsorted(-sizes, -t))]] + t for t in range(int(sizes.max(initial=0)))]
    inner = np.ones(len(labels), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    follows = np.flatnonzero(inner)
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (labels[follows - 1], labels[follows]), 1)
    seen = features.T @ np.eye(2)[labels]
    speed = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(rounds):
        scores = np.exp(np.clip(features @ weights, -30, 30))
        move = np.exp(steps)
        forward, backward = np.zeros_like(scores), np.ones_like(scores)
        for t, at in enumerate(turns):
            forward[at] = scores[at] * (forward[at - 1] @ move if t else 1)
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for at in turns[:0:-1]:
            backward[at - 1] = (scores[at] * backward[at]) @ move.T
            backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
        node = forward * backward
        node /= node.sum(axis=1, keepdims=True)
        pair = forward[follows - 1][:, :, None] * move * (scores[follows] * backward[follows])[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        slopes = [(seen - features.T @ node) / len(labels) - 1e-4 * weights, (seen_steps - pair.sum(axis=0)) / len(labels)]
        for value, rate, slope in zip((weights, steps), speed, slopes):
            rate[:] = 0.9 * rate + slope
            value += rate
    return ChainField(weights, steps)


def line_features(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all texts' lines, and each text's first line (then the end)."""
    features, counts = [], []
    for batch in slices(batches, limit=SHORT_SLICE_BYTES):
        found = measure(text_of(batch["text"]))
        features.append(found.features)
        counts.append(np.diff(found.lines))
    return np.concatenate(features), np.append(0, np.cumsum(np.concatenate(counts)))


def train_field(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ChainField:
    """A field fitted to the lines of up to ``sample`` labelled documents of each quality.

    Lines take their document's label. The sample is the documents whose id has the least hash,
    so it is the same on every run; their texts are read whole. Without documents of both kinds every line is content.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    pick = lambda quality: known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(F.broadcast(pick(0).union(pick(1))), "doc_id").select("quality", "text").toArrow())
    quality = rows["quality"].to_numpy() if rows.num_rows else np.zeros(0)
    if len(set(quality.tolist())) < 2:
        weights = np.zeros((11, 2))
        weights[0, 1] = 1
        return ChainField(weights, np.zeros((2, 2)))
    features, lines = line_features(rows.to_batches())
    field = fit_field(features, np.repeat(quality.astype(np.int64), np.diff(lines)), lines)
    field.weights[0] += (-LEAN, LEAN)
    return field


def content_shares(field: ChainField, found: Measures) -> np.ndarray:
    """The share of each row's words that lie in content lines."""
    content = np.append(0, np.cumsum(found.line_words * field.best(found.features, found.lines)))[found.lines]
    return np.diff(content) / np.maximum(found.n_words, 1)


def line_quality(documents: DataFrame, field: ChainField, least_share: float = CONTENT_SHARE) -> DataFrame:
    """Per document: the base measures, base_failed, content_share and ``kept``.

    A document fails the base rules with under 20 words or with over 30 percent of its words in
    repeated 8-word windows. It is kept if it passes them and at least ``least_share`` of its words
    lie in content lines. ``documents`` needs doc_id and text; other columns are ignored. A null or
    empty text has no words and fails. Repeated rows give repeated results; a null doc_id stays null.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SHORT_SLICE_BYTES):
            found = measure(text_of(batch["text"]))
            failed, share = found.base_failed(), content_shares(field, found)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": found.n_words, "word_chars": found.word_chars, "n_symbols": found.n_symbols,
                "n_dup_lines": found.n_dup_lines, "n_repeat_words": found.n_repeat_words, "base_failed": failed,
                "kept": ~failed & (share >= least_share), "content_share": share})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def keep_good(documents: DataFrame, field: ChainField, least_share: float = CONTENT_SHARE) -> DataFrame:
    """The rows of ``documents`` that ``line_quality`` keeps, all columns unchanged."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SHORT_SLICE_BYTES):
            found = measure(text_of(batch["text"]))
            yield batch.filter(pa.array(~found.base_failed() & (content_shares(field, found) >= least_share)))

    return documents.mapInArrow(run, documents.schema)
