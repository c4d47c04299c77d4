"""Repeated passages and near-duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa

from verilake.llm.jaccard_join import near_duplicates, one_of_each_group, parity_bits, thinned
from verilake.llm.repeats import window_rows
from verilake.llm.substring_dedup import remove_repeated_words
from verilake.llm.suffix_dedup import cut_repeated_bytes, remove_repeated_bytes, window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 1 << 63


def test_words_of_repeated_windows_go(documents, nothing, texts):
    split = [(i, WORD.findall(text or "")) for i, text in texts]
    least = {}
    for i, words in split:
        for j in range(len(words) - 12):
            window = tuple(words[j:j + 13])
            least[window] = min(least.get(window, LAST), LAST if i is None else i)
    want = Counter()
    for i, words in split:
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if least[tuple(words[j:j + 13])] < (LAST if i is None else i):
                gone[j:j + 13] = [True] * 13
        kept = " ".join(word for word, cut in zip(words, gone) if not cut)
        want[i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    assert Counter(map(tuple, remove_repeated_words(documents).collect())) == want
    assert remove_repeated_words(nothing).count() == 0


def test_repeated_bytes_go_everywhere(documents, nothing, texts):
    data = [(i, (text or "").encode()) for i, text in texts]
    seen = Counter(text[j:j + 400] for _, text in data for j in range(len(text) - 399))
    want = Counter()
    for i, text in data:
        gone = bytearray(len(text))
        for j in range(len(text) - 399):
            if seen[text[j:j + 400]] > 1:
                gone[j:j + 400] = b"x" * 400
        kept = bytes(byte for byte, cut in zip(text, gone) if not cut)
        want[i, len(text), gone.count(b"x"), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, remove_repeated_bytes(documents).drop("kept").collect())) == want
    assert remove_repeated_bytes(nothing).count() == 0


def test_the_first_document_keeps_its_passage(documents, nothing, texts):
    data = [(LAST if i is None else i, (text or "").encode()) for i, text in texts]
    least = {}
    for i, text in data:
        for j in range(len(text) - 199):
            least[text[j:j + 200]] = min(least.get(text[j:j + 200], LAST), i)
    want = Counter()
    for i, text in data:
        gone = bytearray(len(text))
        for j in range(len(text) - 199):
            if least[text[j:j + 200]] < i:
                gone[j:j + 200] = b"x" * 200
        kept = bytes(byte for byte, cut in zip(text, gone) if not cut).decode(errors="ignore")
        want[None if i == LAST else i, kept, len(kept)] += 1
    cut = cut_repeated_bytes(documents, window=200)
    assert cut.columns == documents.columns
    assert Counter((row.doc_id, row.text or "", row.n_chars) for row in cut.collect()) == want
    assert cut_repeated_bytes(nothing).count() == 0


def test_comparing_every_window_of_a_batch_takes_little_memory():
    texts = ["".join(map(chr, row)) for row in np.random.default_rng(3).integers(97, 123, (1000, 4000))]
    batch = pa.record_batch({"doc_id": np.arange(1000), "tag": np.arange(1000, dtype=np.int32), "text": texts,
                             "spans": [[{"place": 0, "size": 3801}]] * 1000})
    tracemalloc.start()
    rows = sum(part.num_rows for part in window_rows([batch], partial(window_hashes, window=200), later_only=True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 3801 * 1000 and peak < 150_000_000


def test_near_duplicates_link_as_brute_force_does(documents, nothing, texts):
    sets = []
    for _, text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 75 * len(one | other):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), other in zip(texts, group) if other == g and i is not None), default=None) for g in group}
    want = Counter((i, len(one), least[g] if one else i) for (i, _), one, g in zip(texts, sets, group))
    assert Counter(map(tuple, near_duplicates(documents).collect())) == want
    assert near_duplicates(nothing).count() == 0
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {i for i, _, named in want if i == named}


def test_parity_bits_never_part_similar_sets():
    """Regions cut anywhere keep every set that links with another, and a region of unlike sets goes."""
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 1030).astype(np.uint64)
    sets = [(1, np.append(base[n:], rng.integers(0, 1 << 63, n).astype(np.uint64))) for n in range(0, 40, 4)] + [(1, base[:1020]), (1, base[:990])]
    sets += [(2, rng.integers(0, 1 << 63, 3000).astype(np.uint64)) for _ in range(30)] + [(3, base[:9]), (3, base[:10]), (3, base[20:29])]
    sets.sort(key=lambda one: (one[0], len(one[1])))
    row = np.repeat(np.arange(len(sets)), [len(found) for _, found in sets])
    sizes = np.array([len(found) for _, found in sets])
    columns = {"pivot": [pivot for pivot, _ in sets], "set_id": list(range(len(sets))), "n_shingles": sizes,
               "bits": parity_bits(np.concatenate([found for _, found in sets]), row, sizes)}
    linked = {a for a, (one, x) in enumerate(sets) for b, (other, y) in enumerate(sets) if a != b and one == other
              and 100 * len(np.intersect1d(x, y)) >= 75 * len(np.union1d(x, y))}
    for size in (1, 7, 100):
        batches = pa.table(columns).to_batches(max_chunksize=size)
        kept = {number for batch in thinned(batches, 75) for number in batch["set_id"].to_pylist()}
        assert linked <= kept and not any(sets[number][0] == 2 for number in kept)
