"""Finding licence notices in texts by patience alignment with templates.

A text is aligned with a template at the words that occur once in both. The longest sequence of
such anchors that keeps its order splits text and template into gaps, which are aligned in turn.
The share of the template's words that found a partner is the notice's coverage.

Templates are one-line notices (``NOTICES``) and the licences and file headers in licenses.json.
More can be read from a file of the same form.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.words import Text, hashes, lowered, slices, text_of, words_of

SCHEMA = "doc_id long, license string, first_word long, n_words long, coverage double"
LEAST_COVERAGE = 0.75
LICENSES = Path(__file__).with_name("licenses.json")

# Public licence notices, by the identifier in common use.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
}
# Capitalised words of notices that don't tell licences apart.
_COMMON = frozenset("license version software international gnu".split())
_EDGE = np.zeros(256, dtype=bool)
_EDGE[list(b".,;:!?\"'()[]<>*#")] = True


def read_notices(path: str | Path = LICENSES) -> list[tuple[str, str]]:
    """(licence, text) pairs of a JSON file that lists each licence's texts. Words in braces have to be found, as they tell licences apart."""
    with open(path, encoding="utf-8") as file:
        return [(name, text) for name, texts in json.load(file).items() for text in texts]


def patience(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of equal words (place in the text, place in the template), both rising."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once, there = Counter(text[a:b]), Counter(template[c:d])
        place = {word: at for at, word in enumerate(template[c:d], c) if there[word] == 1}
        anchors = _rising([(at, place[word]) for at, word in enumerate(text[a:b], a) if once[word] == 1 and word in place])
        for at, other in anchors:
            todo.append((a, at, c, other))
            a, c = at + 1, other + 1
        pairs += anchors
        if anchors:
            todo.append((a, b, c, d))
    return sorted(pairs)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise."""
    tops, at, back = [], [], []
    for i, (_, value) in enumerate(pairs):
        k = bisect_left(tops, value)
        tops[k:k + 1] = [value]
        at[k:k + 1] = [i]
        back.append(at[k - 1] if k else -1)
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(pairs[i])
        i = back[i]
    return found[::-1]


def plain_words(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case without punctuation at their ends, and each row's first word (then the end)."""
    words = words_of(text)
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        starts += _EDGE[text.data[starts]] & (ends - starts > 1)
        ends -= _EDGE[text.data[ends - 1]] & (ends - starts > 1)
    return hashes(lowered(text.data), starts, ends), words.rows


def _whole_versions() -> dict[int, int]:
    """For the hash of each of 1.0 to 9.0, that of the number alone: both name the same version."""
    long, short = (plain_words(text_of(pa.array([" ".join(f"{n}{end}" for n in range(1, 10))])))[0].tolist() for end in (".0", ""))
    return dict(zip(long, short))


class Template:
    """A notice's words; those of four letters or more, which tell where to align; and those which tell licences
    apart: the words in braces or, where there are none, names and versions (a capital or digit in front, not the first word)."""

    def __init__(self, name: str, notice: str):
        marked = {at for at, word in enumerate(notice.split()) if word.startswith("{")}
        notice = notice.replace("{", "").replace("}", "")
        text = text_of(pa.array([notice]))
        self.name = name
        self.versions = _whole_versions()
        self.words = [self.versions.get(word, word) for word in plain_words(text)[0].tolist()]
        plain = [word.strip(".,;:\"()") for word in notice.split()]
        self.telling = marked or {at for at, word in enumerate(plain) if at and (word[:1].isupper() or word[:1].isdigit()) and word.lower() not in _COMMON}
        long = [word for word, plain in zip(self.words, notice.split()) if len(plain.strip(".,;:\"()")) >= 4]
        self.signal = np.array(sorted(set(long)), dtype=np.uint64)

    def matches(self, values: np.ndarray, rows: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int]]:
        """(row, first word, last word, matched words) of the notices found, which don't overlap.

        Stretches that hold enough of the notice's long words are aligned, the densest first.
        """
        hits = np.flatnonzero(self.signal[np.minimum(np.searchsorted(self.signal, values), len(self.signal) - 1)] == values)
        width = len(self.words) + len(self.words) // 4 + 1
        owner = np.searchsorted(rows, hits, side="right") - 1
        count = np.searchsorted(hits, np.minimum(hits + width, rows[owner + 1])) - np.arange(len(hits))
        missing = len(self.words) - ceil(least * len(self.words))
        enough = np.flatnonzero(count >= max(1, len(self.signal) - missing))
        starts, ends = [], []
        for k in enough[np.argsort(-count[enough], kind="stable")]:
            hit, row, after = int(hits[k]), int(owner[k]), bisect_right(starts, hits[k])
            # Only words that no notice found so far has taken are aligned.
            free, stop = ends[after - 1] + 1 if after else 0, starts[after] if after < len(starts) else len(values)
            if hit < free:
                continue
            a, b = max(int(rows[row]), hit - width // 2, free), min(int(rows[row + 1]), hit + width, stop)
            pairs = patience([self.versions.get(word, word) for word in values[a:b].tolist()], self.words)
            if len(pairs) >= least * len(self.words) and self.telling <= {at for _, at in pairs}:
                first, last = a + pairs[0][0], a + pairs[-1][0]
                at = bisect_right(starts, first)
                starts.insert(at, first)
                ends.insert(at, last)
                yield row, first, last, len(pairs)


def scan_licenses(documents: DataFrame, notices: Iterable[tuple[str, str]] | None = None,
                  least: float = LEAST_COVERAGE) -> DataFrame:
    """One row for each licence notice found: doc_id, license, its first word's place, its length in words, its coverage.

    A notice counts if at least ``least`` of its template's words are found in order, among them the
    licence's name and version; case and punctuation don't matter. Whole texts are read, and a text can hold several notices. Where notices
    of several licences cover the same words, the one with the most matched words is given.
    ``notices`` are (licence, text) pairs; by default, all that this module knows.
    ``documents`` needs doc_id and text; other columns are ignored. Null and empty texts give no rows,
    repeated rows repeat theirs, and a null doc_id stays null.
    """
    templates = [Template(name, notice) for name, notice in notices or [*NOTICES.items(), *read_notices()]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, rows = plain_words(text_of(batch["text"]))
            found = []
            for template in templates:
                for row, first, last, matched in template.matches(values, rows, least):
                    found.append((-matched, first, last, row, template.name, matched / len(template.words)))
            kept = []
            for one in sorted(found):
                if not any(one[1] <= other[2] and other[1] <= one[2] for other in kept):
                    kept.append(one)
            kept.sort(key=lambda one: one[1])
            at = [one[3] for one in kept]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(at, pa.int64())), "license": pa.array([one[4] for one in kept], pa.string()),
                "first_word": pa.array([int(one[1] - rows[one[3]]) for one in kept], pa.int64()),
                "n_words": pa.array([int(one[2] - one[1] + 1) for one in kept], pa.int64()),
                "coverage": pa.array([one[5] for one in kept], pa.float64())})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
