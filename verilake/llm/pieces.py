"""Byte-level BPE at corpus speed: split whole columns at once, encode each distinct piece once.

The split pattern of the byte-level vocabularies cuts a text into letters, digits, other
signs and white space, each taking one leading space, with the English contractions apart.
Its classes depend on single characters and its neighbours, so a slice of documents is cut
with array operations. Distinct pieces are then few compared with pieces.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Callable

import numpy as np
import regex

from verilake.llm.words import Text, hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE, _LETTER, _NUMBER, _OTHER = 0, 1, 2, 3
_CACHE_PIECES = 400_000


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, _OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            a, b = ord(found[0][0]), ord(found[0][-1])
            table[a:b + 1] = kind
    return table


def code_points(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Each character's code point and first byte."""
    data = text.data
    first = np.flatnonzero((data[:text.bounds[-1]] & 0xC0) != 0x80)
    lead = data[first].astype(np.uint32)
    if not len(lead) or lead.max() < 0x80:
        return lead, first
    code = lead.copy()
    for low, high, size, keep in ((0xC0, 0xE0, 2, 0x1F), (0xE0, 0xF0, 3, 0x0F), (0xF0, 0x100, 4, 0x07)):
        wide = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[wide] & keep
        for k in range(1, size):
            value = (value << 6) | (data[first[wide] + k] & 0x3F)
        code[wide] = value
    return code, first


def split(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the pieces of all rows begin (then the end), and the first piece of each row (then the end)."""
    code, first = code_points(text)
    n = len(code)
    if not n:
        return np.zeros(1, dtype=np.int64), np.zeros(len(text.bounds), dtype=np.int64)
    kind = _classes()[code]
    row_start = np.zeros(n + 1, dtype=bool)
    row_start[np.searchsorted(first, text.bounds)] = True
    change = np.ones(n, dtype=bool)
    change[1:] = (kind[1:] != kind[:-1]) | row_start[1:n]
    cut = change.copy()
    # White space before a word: its last character leaves the run, and joins the word if it is a space.
    before = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~row_start[1:n])
    cut[before] = True
    joined = before[code[before] == 32]
    cut[joined + 1] = False
    # A contraction: an apostrophe that begins a piece and is followed at once by its letters.
    quote = np.flatnonzero((code[:-1] == 39) & cut[:-1] & change[1:] & (kind[1:] == _LETTER) & ~row_start[1:n])
    for ending in CONTRACTIONS:
        at = quote[quote + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            at = at[(code[at + k] == ord(letter)) & ~row_start[at + k]]
        cut[at + 1] = False
        after = at + 1 + len(ending)
        cut[after[after < n]] = True
    starts = first[cut]
    return np.append(starts, text.bounds[-1]), np.searchsorted(starts, text.bounds)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added_tokens(path: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Token ids of whole slices of text; ``encode`` gets the distinct pieces not seen before
    and returns each one's ids as little-endian 32-bit integers."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._known: dict[int, bytes] = {}

    def ids(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice in order, and the first id of each row (then the end)."""
        starts, rows = split(text)
        if len(starts) < 2:
            return np.zeros(0, dtype="<u4"), np.zeros(len(text.bounds), dtype=np.int64)
        found, sample, which = np.unique(hashes(text.data, starts[:-1], starts[1:]),
                                         return_index=True, return_inverse=True)
        if len(self._known) > _CACHE_PIECES:
            self._known.clear()
        keys, known = found.tolist(), self._known
        new = [i for i, key in enumerate(keys) if key not in known]
        data = text.data
        pieces = [data[starts[j]:starts[j + 1]].tobytes() for j in sample[new]]
        known.update(zip([keys[i] for i in new], self._encode(pieces) if pieces else []))
        coded = [known[key] for key in keys]
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        flat, at = np.frombuffer(b"".join(coded), dtype="<u4"), np.cumsum(sizes) - sizes
        counts = sizes[which]
        ends = np.cumsum(counts)
        take = np.arange(ends[-1]) + np.repeat(at[which] - (ends - counts), counts)
        return flat[take], np.append(0, ends)[rows]


def encode_with_added(encoder: PieceEncoder, text: Text, added: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """As ``encoder.ids``, but the ``added`` tokens get their own ids wherever a row spells them out.

    The text between them is split as if it stood alone.
    """
    whole, found, at = text.data[:text.bounds[-1]].tobytes(), [], 0
    pattern = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or rb"(?!)")
    while match := pattern.search(whole, at):
        row_end = text.bounds[np.searchsorted(text.bounds, match.start(), side="right")]
        inside = match.end() <= row_end
        at = match.end() if inside else match.start() + 1
        if inside:
            found.append((match.start(), match.end(), added[match[0]]))
    if not found:
        return encoder.ids(text)
    starts, ends, numbers = np.array(found).T
    # Rows are cut around the tokens. A token's first id is replaced, and its others go.
    bounds = np.unique(np.concatenate([text.bounds, starts, ends]))
    ids, parts = encoder.ids(Text(text.data, bounds))
    first, after = parts[np.searchsorted(bounds, starts)], parts[np.searchsorted(bounds, ends)]
    ids[first] = numbers
    kept = np.ones(len(ids), dtype=bool)
    for a, b in zip(first, after):
        kept[a + 1:b] = False
    return ids[kept], np.append(0, np.cumsum(kept))[parts[np.searchsorted(bounds, text.bounds)]]
