"""Lines that many documents share, against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest

from verilake.llm.line_dedup import drop_common_lines, shared_lines

SCHEMA = "doc_id long, text string, key string, place int, keep int"


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_lines_of_enough_documents_go(spark, texts):
    rows = [(i, text) for i, text in texts if i is not None]
    rows += [(1000 + n, "Home | About\n" + "own line %d\n" % n * 3 + " home | ABOUT \t") for n in range(40)]
    rows += [(2000 + n, "twice\ntwice\n\n\nÄrger\n") for n in range(3)] + [(2003, "twice"), (2004, "ärger"), (None, "twice\nnew")]
    rows += [(3000, "long\n" * 5000 + "end"), (1000, rows[len(texts) - 1][1])]
    holds = Counter(key for _, key in {(row, key_of(line)) for row in rows for line in (row[1] or "").split("\n")})
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key_of(line) or holds[key_of(line)] < 4]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    documents = spark.createDataFrame([(i, text, "k", 1, 2) for i, text in rows], SCHEMA).repartition(5)
    assert Counter(map(tuple, drop_common_lines(documents, 4).collect())) == want


def test_without_documents_there_are_no_rows(nothing):
    assert drop_common_lines(nothing).count() == 0


@pytest.mark.parametrize("size", [1, 3, 100])
@pytest.mark.parametrize("cuts", [[], [5], [4, 9, 20]])
def test_a_line_counts_alike_however_its_rows_are_cut(size, cuts):
    """Ranges and batches may end within a key's rows."""
    rows = [(key, doc, 0, place) for key, documents in ((1, 2), (2, 7), (3, 3), (4, 12)) for doc in range(documents) for place in (0, 1)]
    cuts = [0, *(2 * cut for cut in cuts), len(rows)]
    shared, totals, open_rows = set(), Counter(), []
    for a, b in zip(cuts, cuts[1:]):
        batches = [pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows[i:min(b, i + size)]), (
            pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["key", "doc_id", "tag", "place"]) for i in range(a, b, size)]
        for batch in shared_lines(batches, 5):
            for row in batch.to_pylist():
                if row["documents"] is None:
                    shared.add((row["key"], row["doc_id"], row["place"]))
                else:
                    totals[row["key"]] += row["documents"]
                    open_rows.append((row["key"], row["doc_id"], row["place"]))
    shared |= {row for row in open_rows if row[2] >= 0 and totals[row[0]] >= 5}
    assert shared == {(key, doc, place) for key, doc, _, place in rows if key in (2, 4)}
