"""The dataset's hash tree against a plain one, for sources smaller and larger than a block."""

from __future__ import annotations

import hashlib

import pytest

from verilake.llm.merkle_manifest import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, tree int, node string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def proof(tree: list[list[str]], place: int) -> str:
    text = ""
    for level in tree[:-1]:
        run = place // 16 * 16
        text += "".join(node for i, node in enumerate(level[run:run + 16], run) if i != place)
        place //= 16
    return text


def test_matches_a_plain_tree(spark):
    """Made-up rows: a source of more than a block, one leaf alone, null and repeated values."""
    sizes = {None: 3, "": 1, "large": 4096 + 20, "é": 17, "z": 16} | {f"s{n}": 1 for n in range(15)}
    rows = [(n * 2, source, "en" if n % 3 else None, n, f"Text {n} ß") for source, size in sizes.items() for n in range(size)]
    rows += [(None, "z", None, None, None), (4, "z", "en", 1, "again")]
    received = [text if text is None or i is None or i % 5 else text.lower() for i, _, _, _, text in rows]
    frame = spark.createDataFrame([(*row, other, 1, "n") for row, other in zip(rows, received)], SCHEMA).repartition(4)
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    ordered = {name: sorted(by_source[name], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[4]))) for name in names}
    trees = {name: levels([leaf(row, row[4]) for row in ordered[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    want = {}
    for place, name in enumerate(names):
        for i, row in enumerate(ordered[name]):
            want[trees[name][0][i]] = (row[0], trees[name][-1][0], top[-1][0], digest(proof(trees[name], i) + proof(top, place)))
    found = dataset_manifest(frame, "received").collect()
    assert len(found) == len(rows)
    assert {row.leaf: (row.doc_id, row.subroot, row.root, row.proof_sha256) for row in found} == want
    changed = {leaf(row, row[4]) for row, other in zip(rows, received) if other != row[4]}
    assert {row.leaf for row in found if not row.verified} == changed
    assert all((row.folded_root == row.root) == row.verified for row in found)


def test_an_altered_leaf_makes_the_root_of_the_altered_dataset(spark):
    rows = [(n, "ab"[n % 2], "en", n, f"Text {n}") for n in range(40)]
    given = [row[4].upper() if row[0] == 7 else row[4] for row in rows]
    schema = "doc_id long, source string, lang string, n_chars int, text string, received string"
    one = dataset_manifest(spark.createDataFrame([(*row, text) for row, text in zip(rows, given)], schema), "received")
    other = dataset_manifest(spark.createDataFrame([(*row[:4], text, text) for row, text in zip(rows, given)], schema))
    assert one.where("doc_id = 7").first().folded_root == other.first().root


@pytest.mark.parametrize("height", [1, 2])
def test_several_rounds_of_blocks_give_the_same_tree(spark, height):
    """Small blocks make a small table climb as many rounds as a large one would."""
    frame = spark.createDataFrame([(n, "one" if n % 7 else "two", "en", n, str(n)) for n in range(700)],
                                  "doc_id long, source string, lang string, n_chars int, text string")
    assert sorted(dataset_manifest(frame, height=height).collect()) == sorted(dataset_manifest(frame).collect())


def test_an_empty_table_has_no_rows(nothing):
    assert dataset_manifest(nothing).count() == 0
