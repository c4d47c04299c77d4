"""Token round trips against the tokenizer libraries, and the packing of sequences."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from verilake.llm.bpe import encode_and_decode
from verilake.llm.packing import best_fit_packing
from verilake.llm.pieces import PATTERN, read_added_tokens, read_ranks, vocabulary_path

RANKS = "byte_bpe_50k.tiktoken"


def test_ids_and_texts_match_the_library(documents, nothing, texts):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary_path(RANKS)), special_tokens={})
    want = []
    for i, text in texts:
        ids = encoding.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    got = list(map(tuple, encode_and_decode(documents, vocabulary_path(RANKS)).collect()))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert encode_and_decode(nothing, vocabulary_path(RANKS)).count() == 0


def test_long_words_are_encoded_whole(spark):
    rng = random.Random(2)
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary_path(RANKS)), special_tokens={})
    texts = ["".join(rng.choice(letters) for _ in range(size))
             for letters, size in (("abcdefghijklmnopqrstuvwxyz", 100_000), ("abcXYZéß", 30_000), ("ACGT", 500), ("-", 5_000))]
    want = {i: hashlib.sha256(np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()).hexdigest() for i, text in enumerate(texts)}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.ids_sha256 for r in encode_and_decode(frame, vocabulary_path(RANKS)).collect()} == want


def test_sequences_hold_every_token_once(spark, documents, nothing, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    # Made-up texts that spell out the vocabulary's special token, also across the border of two rows.
    special = [(901, "one <|endoftext|> two"), (902, "<|endoftext|><|endoftext|>"), (903, "some <|endof"), (904, "text|>"),
               (905, "it's  <|endoftext|>'s  end"), (906, "<|endoftext|"), (907, "<|endoftext|>")]
    texts = texts + special
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(special, "doc_id long, text string").coalesce(1))
    added = read_added_tokens(vocabulary_path("byte_bpe_50k.json"))
    rows = best_fit_packing(documents, vocabulary_path(RANKS), capacity=256, added=added).collect()
    want = []
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        start, number = 0, 0
        while start < len(ids):
            length = (len(ids) - start - 1) % 256 + 1
            want.append((i, number, start, length, zlib.crc32(np.array(ids[start:start + length], dtype="<u4").tobytes())))
            start, number = start + length, number + 1
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(want, key=str)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= 1.1 * sum(filled.values()) / 256 + 1
    assert best_fit_packing(nothing, vocabulary_path(RANKS)).count() == 0
