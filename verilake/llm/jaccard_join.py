"""Near-duplicate documents: an exact Jaccard join of word n-gram sets by pivots and regions.

The Jaccard distance is a metric, so documents close to each other lie about as far from any
third. Two sets that are similar enough must share one of their rarest n-grams, counted in a
fixed number of buckets over the whole corpus. All sets that share such an n-gram form a
region around one of them, the pivot. Many of them share no more than a passage. So each set also has a
few parity bits, and two sets differ in at least as many n-grams as their bits do: a set stays in a
region only if another's bits are near enough. A set at the border of several regions is replicated to
each that may hold a partner it meets nowhere else. A region too large for a task is split into
blocks, which are replicated so that every two blocks meet.

Within a region, sets are ordered by their distance to the first pivot. Further pivots are
compared only with the sets whose distance lies in the window that the triangle inequality
leaves, and each pivot's links join components. Sets outside the largest component become
pivots in turn until no two sets of different components are left uncompared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verilake.llm.components import connected_components
from verilake.llm.staging import broadcast_if_small, run_folder, written
from verilake.llm.words import RangeHashes, Text, hashes, lowered, mix, signed, slices, text_of, words_of

BUCKET_BITS = 22
BLOCK_SHINGLES = 2_000_000
COMPONENT_PARTS = 64
LEAST_BITS = 1024
# Regions of more sets than this are not thinned out by parity bits.
MOST_COMPARED = 8192
_SALT = np.uint64(0xA24BAED4963EE407)


def shingle_sets(text: Text, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each row, sorted, with their row and the sizes of all rows.

    A row with fewer words than ``width`` has its whole sequence as its one n-gram, or none.
    """
    text = Text(lowered(text.data), text.bounds)
    words = words_of(text)
    counts = np.diff(words.rows)
    values = RangeHashes(hashes(text.data, words.starts, words.ends))
    row = np.repeat(np.arange(len(counts)), np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
    place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    start = words.rows[row] + place
    found = values.of(start, np.minimum(start + width, words.rows[row + 1]))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    found, row = found[fresh], row[fresh]
    return found, row, np.bincount(row, minlength=len(counts))


def _set_ids(found: np.ndarray, row: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name of each row's set, which depends on its elements alone."""
    total = np.append(np.uint64(0), np.cumsum(mix(found, _SALT), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes], sizes.astype(np.uint64))


def parity_bits(found: np.ndarray, row: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each row: whether an odd number of its n-grams fall on each of some bits, about as many bits as n-grams."""
    widths = np.maximum(LEAST_BITS, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(widths)
    places, counts = np.unique((ends - widths)[row] + (found & (widths[row] - 1).astype(np.uint64)).astype(np.int64), return_counts=True)
    odd = places[counts % 2 == 1]
    out = np.zeros(int(widths.sum()) // 64, dtype=np.uint64)
    np.bitwise_or.at(out, odd // 64, np.uint64(1) << (odd % 64).astype(np.uint64))
    data = out.tobytes()
    return [data[end - width:end] for end, width in zip(ends // 8, widths // 8)]


class FoldedBits:
    """Parity bits of sets of different sizes, ready to be compared: larger ones also folded to each smaller width."""

    def __init__(self, bits: list[bytes]):
        self._widths = np.array([len(part) for part in bits], dtype=np.int64) // 8
        self._folded = {}
        for width in np.unique(self._widths):
            members = np.flatnonzero(self._widths >= width)
            place = np.zeros(len(bits), dtype=np.int64)
            place[members] = np.arange(len(members))
            self._folded[width] = place, np.stack([
                np.bitwise_xor.reduce(np.frombuffer(bits[i], dtype=np.uint64).reshape(-1, width), axis=0) for i in members])

    def apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """In how many bits each pair of sets differs."""
        shared, out = np.minimum(self._widths[one], self._widths[other]), np.zeros(len(one), dtype=np.int64)
        for width in np.unique(shared):
            pairs = np.flatnonzero(shared == width)
            place, folded = self._folded[width]
            out[pairs] = np.bitwise_count(folded[place[one[pairs]]] ^ folded[place[other[pairs]]]).sum(axis=1, dtype=np.int64)
        return out


def may_link(region: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """Marks the sets that may link with another of their region. Sets come in the order of regions, then of sizes.

    Similar sets differ in few n-grams for their sizes, and their bits in no more.
    """
    near, at, folded = np.zeros(len(region), dtype=bool), np.arange(len(region)), FoldedBits(bits)
    for step in range(1, len(region)):
        at = at[at + step < len(region)]
        at = at[(region[at] == region[at + step]) & (100 * sizes[at] >= percent * sizes[at + step])]
        if not len(at):
            break
        one = at[~(near[at] & near[at + step])]
        one = one[(100 + percent) * folded.apart(one, one + step) <= (100 - percent) * (sizes[one] + sizes[one + step])]
        near[one] = near[one + step] = True
    return near


def thinned(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rows of whole regions, sorted by region and size, that may link with another."""
    held, large = None, None

    def kept(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        near = may_link(rows["pivot"].to_numpy(), rows["n_shingles"].to_numpy(), rows["bits"].to_pylist(), percent)
        yield from rows.filter(pa.array(near)).drop_columns("bits").to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        pivot = rows["pivot"].to_numpy()
        last = int(np.searchsorted(pivot, pivot[-1]))
        if large is not None:
            more = int(np.searchsorted(pivot, large, side="right"))
            yield from rows[:more].drop_columns("bits").to_batches()
            rows, last = rows[more:], max(0, last - more)
            if not len(rows):
                held = None
                continue
            large = None
        if last:
            yield from kept(rows[:last])
        held = rows[last:]
        if len(held) > MOST_COMPARED:
            yield from held.drop_columns("bits").to_batches()
            held, large = None, pivot[-1]
    if held is not None:
        yield from kept(held)


def _bucket_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold an n-gram of each hash bucket: 2^22 numbers, whatever the corpus.

    A task counts up to 255 for a bucket, which is enough to tell rare from common.
    """
    parts = 64

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in slices(batches):
            found, _, _ = shingle_sets(text_of(batch["text"]), width)
            total += np.bincount((found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total))
        yield pa.record_batch({"part": pa.array(range(parts), pa.int32()),
                               "counts": [part.tobytes() for part in np.minimum(total, 255).astype(np.uint8).reshape(parts, -1)]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), dtype=np.uint8).astype(np.int32) for counts in rows["counts"])
        return pa.table({"part": rows["part"][:1], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    return (np.concatenate([np.frombuffer(row.counts, dtype=np.int32) for row in sorted(rows, key=lambda row: row.part)])
            if rows else np.zeros(1 << BUCKET_BITS, dtype=np.int32))


def region_links(found: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """A component number for each set of a region; sets link when their similarity is at least ``percent``."""
    n = len(sizes)
    starts = np.cumsum(sizes) - sizes
    tokens = np.unique(found, return_inverse=True)[1]
    member = np.zeros(int(tokens.max(initial=0)) + 1, dtype=bool)

    def shared(pivot: int, low: int, high: int) -> np.ndarray:
        own = tokens[starts[pivot]:starts[pivot] + sizes[pivot]]
        member[own] = True
        a = starts[low]
        b = starts[high - 1] + sizes[high - 1]
        counts = np.add.reduceat(member[tokens[a:b]].astype(np.int32), starts[low:high] - a)
        member[own] = False
        return counts

    both = shared(0, 0, n)
    distance = 1 - both / (sizes + sizes[0] - both)
    order = np.argsort(distance, kind="stable")
    tokens = tokens[np.repeat(starts[order], sizes[order]) + np.arange(len(tokens))
                    - np.repeat(np.cumsum(sizes[order]) - sizes[order], sizes[order])]
    sizes, distance = sizes[order], distance[order]
    starts = np.cumsum(sizes) - sizes
    reach = 1 - percent / 100 + 1e-9
    component, done = np.arange(n), np.zeros(n, dtype=bool)
    while True:
        waiting = np.bincount(component[~done], minlength=n)
        largest = waiting.argmax()
        rest = np.flatnonzero(~done & (component != largest))
        if not len(rest):
            break
        pivot = rest[0]
        low = np.searchsorted(distance, distance[pivot] - reach)
        high = np.searchsorted(distance, distance[pivot] + reach, side="right")
        both = shared(pivot, low, high)
        near = 100 * both >= percent * (sizes[low:high] + sizes[pivot] - both)
        component[np.isin(component, component[low:high][near])] = component[pivot]
        done[pivot] = True
    out = np.empty(n, dtype=np.int64)
    out[order] = component
    return out


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Per document: n_shingles and component_id, the least doc_id that links lead to, itself included.

    A document's set holds its distinct n-grams of ``width`` words, A to Z in lower case; two
    documents link when their sets' intersection is at least ``percent`` percent of their union.
    All links count: nothing is sampled, and groups have no largest size. ``documents`` needs
    doc_id and text; other columns are ignored. Without words a document has an empty set and
    links with nothing. Repeated rows are copies of each other. A null doc_id stays null and
    names no component unless all its members' ids are null.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    folder = run_folder(spark, "jaccard_join")
    rarity = spark.sparkContext.broadcast(_bucket_counts(texts, width))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, row, sizes = shingle_sets(text_of(batch["text"]), width)
            ids = _set_ids(found, row, sizes)
            order = np.lexsort((found, rarity.value[(found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = np.zeros(len(ids), dtype=bool)
            first[np.unique(ids, return_index=True)[1]] = True
            rare = (place <= sizes[row] + (-percent * sizes[row] // 100)) & first[row]
            keys = found[order][rare]
            counts = np.bincount(row[rare], minlength=len(ids))
            ends = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "set_id": signed(ids), "n_shingles": sizes,
                                   "bits": parity_bits(found, row, sizes), "rare": pa.ListArray.from_arrays(pa.array(ends), signed(keys))})

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    sets = written(hashed.mapInArrow(
        measure, "doc_id long, text_hash long, set_id long, n_shingles long, bits binary, rare array<long>"), f"{folder}/sets")
    pivot = F.min("set_id").over(Window.partitionBy("key"))
    regions = (sets.select("set_id", "n_shingles", F.explode("rare").alias("key")).withColumn("pivot", pivot)
               .withColumn("last", F.max("set_id").over(Window.partitionBy("key"))).where("pivot <> last")
               .select("pivot", "set_id", "n_shingles").distinct())
    bits = sets.select("set_id", "bits").groupBy("set_id").agg(F.first("bits").alias("bits"))
    regions = (regions.join(bits, "set_id").select("pivot", "set_id", "n_shingles", "bits").repartition("pivot")
               .sortWithinPartitions("pivot", "n_shingles", "set_id")
               .mapInArrow(lambda batches: thinned(batches, percent), "pivot long, set_id long, n_shingles long"))
    regions = written(regions, f"{folder}/regions")
    # A set's home is the first of its regions. Sets with one home meet there, so another region that holds only
    # sets with one home is of no use.
    home = regions.groupBy("set_id").agg(F.min("pivot").alias("home"))
    useful = (regions.join(home, "set_id").groupBy("pivot").agg(F.min("home").alias("first"), F.max("home").alias("last"))
              .where("first <> last or first = pivot").select("pivot"))
    regions = written(regions.join(useful, "pivot"), f"{folder}/useful")

    blocks = regions.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")
    members = (regions.join(blocks, "pivot").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
               .select("set_id", F.struct("pivot", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
                       .alias("region")))
    # One document stands for all that have its set.
    named = sets.withColumn("name", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash"))
    chosen = (members.groupBy("set_id").agg(F.collect_list("region").alias("regions"))
              .join(named.groupBy("set_id").agg(F.min("name").alias("name")), "set_id")
              .select("name.*", "set_id", "regions"))

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, _, sizes = shingle_sets(text_of(batch["text"]), width)
            ends = np.append(0, np.cumsum(sizes)) * 8
            data = found.tobytes()
            yield pa.record_batch({"set_id": batch["set_id"], "regions": batch["regions"],
                                   "shingles": [data[a:b] for a, b in zip(ends, ends[1:])]})

    region = "struct<pivot: long, a: int, b: int>"
    chosen = written(chosen, f"{folder}/chosen")
    named_texts = hashed.select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash", "text")
    # While they are few, only the chosen documents' texts are shuffled.
    named_texts = named_texts.join(broadcast_if_small(chosen.select("id", "text_hash")), ["id", "text_hash"], "left_semi")
    expanded = (named_texts.join(chosen, ["id", "text_hash"]).select("set_id", "regions", "text")
                .mapInArrow(expand, f"set_id long, regions array<{region}>, shingles binary")
                .select("set_id", "shingles", F.explode("regions").alias("region")).select("region.*", "set_id", "shingles"))

    def join(rows: pa.Table) -> pa.Table:
        ids, at = np.unique(rows["set_id"].to_numpy(), return_index=True)
        rows = rows.take(at)
        sizes = pc.binary_length(rows["shingles"]).to_numpy().astype(np.int64) // 8
        found = np.frombuffer(b"".join(rows["shingles"].to_pylist()), dtype=np.uint64)
        component = region_links(found, sizes, percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, component, ids)
        linked = least[component] != ids
        return pa.table({"a": ids[linked], "b": least[component][linked]})

    links = expanded.groupBy("pivot", "a", "b").applyInArrow(join, "a long, b long")
    groups = connected_components(links)
    named = sets.select("doc_id", "n_shingles", "set_id").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    # A component can hold a large share of all documents, so its documents are dealt into parts that each learn the least id.
    named = named.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COMPONENT_PARTS)))
    least = (named.where("n_shingles > 0").groupBy("component", "part").agg(F.min("doc_id").alias("least"))
             .withColumn("least", F.min("least").over(Window.partitionBy("component"))))
    return (named.join(least, ["component", "part"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: of each group the least doc_id stays, all columns unchanged.

    Rows without an id stay, and so do rows that repeat an id that stays.
    """
    gone = near_duplicates(documents, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    gone = written(gone, run_folder(documents.sparkSession, "near_duplicates"))
    return documents.join(broadcast_if_small(gone), "doc_id", "left_anti").select(documents.columns)
