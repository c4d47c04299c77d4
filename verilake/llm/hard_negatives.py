"""Hard negatives for contrastive training: near vectors with another label, found by exact scores.

Scores are inner products of whole numbers, taken for several candidates at once. Components are
shifted to start at 0, and those of a few candidates become the digits of one wide number
(Kronecker's substitution). An anchor's component is multiplied with that number once, the products
add up without a carry from one field to the next, and the sums are read from the fields. Then
the shifts are taken off again. Numbers below 2^53 are exact in floating point, so a block of
products is one matrix product.

Vectors are dealt into groups and anchors into others, and every two groups meet. One pass finds
each anchor's positives, a second one the negatives that score close below them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verilake.llm.staging import run_folder, written
from verilake.llm.topk_search import matrix, scaled

EXACT_BITS = 53
GROUP_VECTORS, GROUP_ANCHORS, CHUNK_ANCHORS = 8192, 16384, 512
_MOST = (1 << 63) - 1
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long"


def packed_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner products of rows of small whole numbers, for as many vectors at once as fit in one number."""
    low_a, low_v = anchors.min(initial=0), vectors.min(initial=0)
    a, v = anchors - low_a, vectors - low_v
    bits = max(1, int(a.max(initial=0) * v.max(initial=0) * a.shape[1]).bit_length())
    fields = EXACT_BITS // bits
    a_sums, v_sums = a.sum(axis=1), v.sum(axis=1)
    padded = np.zeros((-(-len(v) // fields) * fields, v.shape[1]))
    padded[:len(v)] = v
    wide = np.tensordot(2.0 ** (bits * np.arange(fields)), padded.reshape(-1, fields, v.shape[1]), (0, 1))
    products = (a @ wide.T).astype(np.int64)
    sums = (products[:, :, None] >> (bits * np.arange(fields))) & ((1 << bits) - 1)
    shift = low_v * a_sums[:, None] + low_a * v_sums + low_a * low_v * a.shape[1]
    return sums.reshape(len(a), len(padded))[:, :len(v)] + shift.astype(np.int64)


def whole_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner products of rows of any whole numbers; what exceeds 64 bits becomes the nearest number that doesn't."""
    a, v = (np.array([int(x) for x in part.ravel()], dtype=object).reshape(part.shape) for part in (anchors, vectors))
    return np.clip(a @ v.T, -_MOST, _MOST).astype(np.int64)


def exact_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products. Rows with components too large for a field are multiplied on their own."""
    most = np.sqrt(2.0 ** EXACT_BITS / max(1, anchors.shape[1])) / 2 - 1
    small_a, small_v = (np.abs(part).max(axis=1, initial=0) <= most for part in (anchors, vectors))
    out = np.empty((len(anchors), len(vectors)), dtype=np.int64)
    out[np.ix_(small_a, small_v)] = packed_scores(anchors[small_a], vectors[small_v])
    if not small_a.all():
        out[~small_a] = whole_scores(anchors[~small_a], vectors)
    if not small_v.all():
        out[:, ~small_v] = whole_scores(anchors, vectors[~small_v])
    return out


def least_score(score: int, percent: int) -> int:
    """The least whole number that is at least ``percent`` percent of ``score``."""
    return -(-percent * score // 100)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each vector whose id is divisible by ``every`` and each of its positives: the first negatives.

    A row's score is the inner product of the scaled, rounded vectors; higher scores come first, and ties go
    to the smaller id. An anchor's positives are its first rows of the same label. A positive's
    negatives are the first rows of other labels that score at least ``percent`` percent of it, and not more than it.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored. Rows with a null id or label, a null
    or empty vector, or a null or non-finite component take no part. A vector never finds rows with its own id; a
    repeated id asks once, with its least row, and is found as often as it occurs. Shorter vectors count as ending
    in zeros. Scores beyond 64 bits count as the nearest number within them. An anchor without positives, or a
    positive without negatives, gives no row.
    """
    folder = run_folder(vectors.sparkSession, "hard_negatives")
    coded = written(scaled(vectors.where("label is not null").withColumn("label", F.col("label").cast("long")), scale, ["label"]),
                    f"{folder}/vectors")
    total = coded.count()
    groups, anchor_groups = max(1, -(-total // GROUP_VECTORS)), max(1, -(-total // (every * GROUP_ANCHORS)))
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = coded.withColumn("a", group(groups)).withColumn("b", each(anchor_groups)).groupBy("a", "b")
    anchors = written(coded.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "code")).alias("row"))
                      .select("vec_id", "row.*"), f"{folder}/anchors")
    anchors = anchors.withColumn("b", group(anchor_groups)).withColumn("a", each(groups))

    def opened(asked: pa.Table, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Ids, labels and components of the anchors, then of the vectors in the order of their ids."""
        rows = rows.sort_by("vec_id")
        width = max((len(code.as_py()) // 8 for table in (asked, rows) for code in table["code"]), default=0)
        return tuple(part for table in (asked, rows) for part in
                     (table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["code"], width)))

    def find_positives(asked: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, codes, others, other_labels, other_codes = opened(asked, rows)
        found = [np.zeros((3, 0), dtype=np.int64)]
        for label in np.intersect1d(labels, other_labels):
            alike = np.flatnonzero(other_labels == label)
            own = np.flatnonzero(labels == label)
            for part in np.split(own, range(CHUNK_ANCHORS, len(own), CHUNK_ANCHORS)):
                for anchor, scores in zip(ids[part], exact_scores(codes[part], other_codes[alike])):
                    near = np.flatnonzero(others[alike] != anchor)
                    near = near[np.argsort(-scores[near], kind="stable")[:positives]]
                    found.append(np.stack([np.full(len(near), anchor), others[alike[near]], scores[near]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1))))

    def find_negatives(asked: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, codes, others, other_labels, other_codes = opened(asked, rows)
        found = [np.zeros((6, 0), dtype=np.int64)]
        wanted = asked["positives"].to_pylist()
        for start in range(0, len(ids), CHUNK_ANCHORS):
            for i, scores in enumerate(exact_scores(codes[start:start + CHUNK_ANCHORS], other_codes), start):
                unlike = np.flatnonzero(other_labels != labels[i])
                unlike = unlike[np.argsort(-scores[unlike], kind="stable")]
                falling = -scores[unlike]
                for positive in wanted[i]:
                    score = positive["positive_score"]
                    first = np.searchsorted(falling, -score)
                    after = np.searchsorted(falling, -least_score(score, percent), side="right")
                    near = unlike[first:min(after, first + negatives)]
                    one = np.ones(len(near), dtype=np.int64)
                    found.append(np.stack([one * ids[i], one * positive["place"], one * positive["positive_id"], one * score,
                                           others[near], scores[near]]))
        columns = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": columns[0], "place": pa.array(columns[1].astype(np.int32)), "positive_id": columns[2],
                         "positive_score": columns[3], "negative_id": columns[4], "negative_score": columns[5]})

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = (anchors.groupBy("a", "b").cogroup(dealt).applyInArrow(find_positives, POSITIVES)
            .withColumn("place", place).where(F.col("place") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("positives")))
    near = written(near.withColumnRenamed("anchor_id", "vec_id"), f"{folder}/positives")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (anchors.join(near, "vec_id").groupBy("a", "b").cogroup(dealt).applyInArrow(find_negatives, NEGATIVES)
            .withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
