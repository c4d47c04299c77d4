"""Quality classifier: the perplexity of texts under an n-gram model of trusted text.

The model is an interpolated, modified Kneser-Ney model of characters. Its counts cover every
trusted text and are made and joined by Spark, dealt by n-gram. The most frequent n-grams, a bounded
number, are scored where a text lies. Only the runs of text with others are dealt to groups: a group's
distinct n-grams are joined with the whole model, and what is found goes to the task that scores the
group. So no task or driver holds the model, no n-gram is left out, and most text stays in place.
A document is rejected if its perplexity lies beyond what trusted documents of its language show.

A few insults in normal prose don't move the perplexity. So words and word pairs are also counted in
toxic and in trusted documents, and a document with one that clearly speaks for toxic text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from verilake.llm.license_scan import plain_words
from verilake.llm.pieces import code_points
from verilake.llm.staging import broadcast_if_small, run_folder, written
from verilake.llm.words import SHORT_SLICE_BYTES, Text, covered, gathered, mix, segment_sums, signed, slices, text_of

ORDER = 4
GROUP_BYTES = 8 << 20
# How many of the longest n-grams every task gets, at 16 bytes each.
COMMON_GRAMS = 1 << 19
QUANTILE, MARGIN = 0.99, 1.25
PRIOR_CHARACTERS = 100
# How far a word must raise the log odds of toxic text, with so many documents of the usual mixture added to its own.
TOXIC_ODDS, PRIOR_DOCUMENTS = 2.5, 5
_SEED = np.uint64(0x9FB21C651E98DF25)
# The probability of a character that trusted text never shows.
_UNSEEN = 1e-6


class Table(NamedTuple):
    """N-grams by rising key, with their chances (0: none) and their weights as contexts; ``first`` has
    the place where the keys that begin with the same ``bits`` bits begin."""

    keys: np.ndarray
    chances: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    bits: int

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; for keys that aren't there, that of the last row, which has no chance and weight 1."""
        part = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        at, end = self.first[part], self.first[part + 1]
        found = np.full(len(keys), len(self.keys) - 1)
        todo = np.flatnonzero(at < end)
        while len(todo):
            same = self.keys[at[todo]] == keys[todo]
            found[todo[same]] = at[todo[same]]
            todo = todo[~same]
            at[todo] += 1
            todo = todo[at[todo] < end[todo]]
        return found


def table_of(keys: np.ndarray, chances: np.ndarray, weights: np.ndarray) -> Table:
    """The table of n-grams with these keys, chances and weights; NaN where there is none."""
    order = np.argsort(keys)
    keys, bits = keys[order], max(8, len(keys).bit_length() + 1)
    first = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return Table(np.append(keys, np.uint64(0)), np.append(np.nan_to_num(chances[order], nan=0), 0),
                 np.append(np.nan_to_num(weights[order], nan=1), 1), first, bits)


def gram_rows(batches: Iterable[pa.RecordBatch], order: int = ORDER) -> Iterator[pa.RecordBatch]:
    """(gram, n) for the runs of ``order`` characters of each slice of text."""
    for batch in slices(batches, limit=SHORT_SLICE_BYTES):
        code, bounds = _characters(text_of(batch["text"]))
        ends = np.flatnonzero(_position(bounds) >= order - 1)
        key = code[ends].astype(np.uint64)
        for k in range(1, order):
            key = mix(key, code[ends - k].astype(np.uint64))
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        grams = np.ascontiguousarray(code[ends[first][:, None] + np.arange(1 - order, 1)].astype(np.uint32))
        yield pa.record_batch({"gram": [gram.tobytes().decode("utf-32-le") for gram in grams], "n": counts})


def gram_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n) for every run of ``order`` characters of the texts; runs don't cross rows."""
    return texts.mapInArrow(partial(gram_rows, order=order), "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _characters(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a slice and each row's first (then the end)."""
    code, first = code_points(text)
    return code, np.searchsorted(first, text.bounds)


def _position(bounds: np.ndarray) -> np.ndarray:
    """Each character's place in its row."""
    sizes = np.diff(bounds)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, chance, weight, n) for n-grams of all orders, from the counts of the longest.

    Shorter n-grams count the different characters before them. Each count gives up a discount,
    which depends on whether it is 1, 2 or more; what a context's n-grams give up is its
    ``weight`` for the n-gram without its first character. A context that is no n-gram itself
    has no ``chance``, and a longest n-gram has no ``weight``.
    """
    folder = run_folder(counts.sparkSession, "language_model")
    levels = [written(counts, f"{folder}/counts-{order}")]
    for size in range(order - 1, 0, -1):
        levels.append(written(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")),
                              f"{folder}/counts-{size}"))
    shorter, tables = None, []
    for size, level in enumerate(reversed(levels), 1):
        few = level.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in range(1, 5)]).first()
        y = few.n1 / max(few.n1 + 2 * few.n2, 1)
        cut = [min(max(k - (k + 1) * y * few[k] / max(few[k - 1], 1), 0.1), k - 0.1) for k in (1, 2, 3)]
        discount: Column = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        level = level.withColumn("context", F.substring("gram", 1, size - 1)).withColumn("discount", discount)
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("weight"))
        own = (level.join(contexts, "context").withColumn("suffix", F.substring("gram", 2, size - 1))
               .withColumn("share", (F.col("n") - F.col("discount")) / F.col("total")))
        if shorter is None:
            scored = own.select("gram", "n", (F.col("share") + F.col("weight") * _UNSEEN).alias("chance"))
        else:
            below = shorter.select(F.col("gram").alias("suffix"), F.col("chance").alias("below"))
            scored = own.join(below, "suffix", "left").select(
                "gram", "n", (F.col("share") + F.col("weight") * F.coalesce("below", F.lit(_UNSEEN))).alias("chance"))
            weights = contexts.select(F.col("context").alias("gram"), "weight", "total")
            tables.append(shorter.join(weights, "gram", "full").select(
                "gram", "chance", "weight", F.coalesce("total", "n").alias("n")))
        shorter = written(scored, f"{folder}/chances-{size}")
    tables.append(shorter.select("gram", "chance", F.lit(None).cast("double").alias("weight"), "n"))
    return reduce(DataFrame.union, tables)


def _keys(code: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each run of ``size`` characters, by the places of their last ones."""
    key = np.full(len(ends), _SEED + np.uint64(size))
    for k in range(size):
        key = mix(key, code[ends - k].astype(np.uint64))
    return key


def keyed(model: DataFrame, order: int = ORDER) -> DataFrame:
    """(key, chance, weight, n) for the n-grams of a model; only the longest have an ``n``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, bounds = _characters(text_of(batch["gram"]))
            sizes, keys = np.diff(bounds), np.zeros(batch.num_rows, dtype=np.uint64)
            for size in np.unique(sizes):
                keys[sizes == size] = _keys(code, bounds[1:][sizes == size] - 1, int(size))
            yield pa.record_batch({"key": signed(keys), "chance": batch["chance"], "weight": batch["weight"], "n": batch["n"]})

    longest = F.when(F.length("gram") == order, F.col("n")).alias("n")
    return (model.where("gram <> ''").select("gram", "chance", "weight", longest)
            .mapInArrow(run, "key long, chance double, weight double, n long"))


def common_grams(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and chances of a keyed model's longest n-grams; of more than ``most``, about as many of the most frequent ones."""
    longest = model.where("n is not null")
    total = longest.count()
    if total > most:
        longest = longest.where(F.col("n") > longest.agg(F.percentile_approx("n", 1 - most / total, 10_000)).first()[0])
    found = longest.select("key", "chance").toArrow()
    return found["key"].to_numpy().view(np.uint64), found["chance"].to_numpy()


def _one_of_each(keys: np.ndarray) -> np.ndarray:
    """The place of one of each distinct key."""
    slots, todo, found = np.zeros(1 << 18, dtype=np.int64), np.arange(len(keys)), []
    while len(todo):
        slot = (keys[todo] & np.uint64(len(slots) - 1)).astype(np.int64)
        slots[slot] = todo
        winner = slots[slot]
        found.append(todo[winner == todo])
        todo = todo[keys[winner] != keys[todo]]
    return np.concatenate([todo, *found])


def wanted_keys(text: Text, order: int = ORDER) -> np.ndarray:
    """The distinct keys of all n-grams that ``perplexities`` may ask for."""
    code, bounds = _characters(text)
    ends = np.flatnonzero(_position(bounds) >= order - 1)
    ends = ends[_one_of_each(_keys(code, ends, order))]
    return np.unique(np.concatenate([_keys(code, ends - back, size) for size in range(1, order + 1)
                                     for back in (0, 1) if size + back <= order]))


def log_chances(text: Text, table: Table, order: int = ORDER) -> np.ndarray:
    """The sum of the log chances of each row's characters, all but the first few."""
    code, bounds = _characters(text)
    todo = np.flatnonzero(_position(bounds) >= order - 1)
    chance = np.ones(len(code))
    for size in range(order, 0, -1):
        own = table.chances[table.find(_keys(code, todo, size))]
        known = own > 0
        chance[todo[known]] *= own[known]
        # What the longer forms don't show is left to the shorter one, as far as the context allows.
        todo = todo[~known]
        chance[todo] *= table.weights[table.find(_keys(code, todo - 1, size - 1))] if size > 1 else _UNSEEN
    return _row_sums(np.log(np.maximum(chance, 1e-30)), bounds)


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values))
    return total[bounds[1:]] - total[bounds[:-1]]


def score_common(text: Text, common: Table, order: int = ORDER) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Each row's number of characters, the log chances that ``common`` n-grams give, and the runs of text left to the whole model.

    A run begins with the context of its first character. Runs that would overlap are one, so they never exceed the text.
    """
    code, first = code_points(text)
    bounds = np.searchsorted(first, text.bounds)
    places = np.flatnonzero(_position(bounds) >= order - 1)
    own = common.chances[common.find(_keys(code, places, order))]
    others = places[own == 0]
    fresh = np.diff(others, prepend=-order) >= order
    starts, ends = others[fresh], others[np.append(fresh, True)[1:]] + 1
    logs = np.zeros(len(code))
    logs[places[own > 0]] = np.log(own[own > 0])
    logs[covered(starts, ends, len(code))] = 0
    edges = np.append(first, text.bounds[-1])
    begin, end = edges[starts - order + 1], edges[ends]
    offsets = np.append(0, np.cumsum(end - begin)).astype(np.int32)
    runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(gathered(text.data, begin, end)))
    return np.diff(bounds), _row_sums(logs, bounds), pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int32()), runs)


def common_scores(batches: Iterable[pa.RecordBatch], table: Table, members: Table | None) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray | pa.Array]]]:
    """Each slice of the batches with what ``score_common`` finds in its texts (size, logs, runs), and whether they hold any of ``members``."""
    for batch in slices(batches, limit=SHORT_SLICE_BYTES):
        text = text_of(batch["text"])
        sizes, logs, runs = score_common(text, table)
        toxic = np.zeros(batch.num_rows, dtype=bool)
        if members:
            words, bounds = _phrases(text)
            toxic = segment_sums(members.chances[members.find(words)] > 0, bounds) > 0
        yield batch, {"size": sizes, "logs": logs, "runs": runs, "toxic": toxic}


def trusted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that some label calls good and none calls bad or toxic."""
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id"))
    return (documents.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
            .join(broadcast_if_small(good), "doc_id", "left_semi"))


def _phrases(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every word and of every word with the one before it, in text order, and each row's first (then the end)."""
    words, rows = plain_words(text)
    before = np.append(_SEED, words[:-1])[:len(words)]
    before[rows[:-1][rows[:-1] < len(words)]] = _SEED
    return np.column_stack([words, mix(before, words)]).ravel(), 2 * rows


def _document_counts(documents: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """(key, n): in how many documents each word and word pair occurs, or each of ``only``."""
    table = None if only is None else _members(only)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SHORT_SLICE_BYTES):
            keys, rows = _phrases(text_of(batch["text"]))
            row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            if table:
                known = table.chances[table.find(keys)] > 0
                keys, row = keys[known], row[known]
            order = np.lexsort((row, keys))
            keys, row = keys[order], row[order]
            fresh = np.ones(len(keys), dtype=bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
            found, counts = np.unique(keys[fresh], return_counts=True)
            yield pa.record_batch({"key": signed(found), "n": counts})

    return documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _members(keys: np.ndarray) -> Table:
    return table_of(keys, np.ones(len(keys)), np.ones(len(keys)))


def toxic_phrases(documents: DataFrame, good: DataFrame, labels: DataFrame) -> np.ndarray:
    """Keys of the words and word pairs that speak for toxic text, by the documents labelled toxic and the ``good`` ones."""
    bad = (documents.select("doc_id", F.col("text").cast("string"))
           .join(broadcast_if_small(labels.where("toxic = 1").select("doc_id").distinct()), "doc_id", "left_semi"))
    n_bad, n_good = bad.count(), good.count()
    if not n_bad or not n_good:
        return np.zeros(0, dtype=np.uint64)
    odds, prior = n_bad / n_good, PRIOR_DOCUMENTS / (n_bad + n_good)
    needed = odds * np.exp(TOXIC_ODDS)
    # What is too rare in toxic text, even if good text never shows it, needn't be counted there.
    often = _document_counts(bad).where(F.col("n") + prior * n_bad > needed * prior * n_good).toArrow()
    keys, counts = (often[name].to_numpy() for name in ("key", "n"))
    keys = keys.view(np.uint64)
    there = _document_counts(good, keys).toArrow()
    table = table_of(there["key"].to_numpy().view(np.uint64), there["n"].to_numpy().astype(float), np.ones(there.num_rows))
    return keys[counts + prior * n_bad > needed * (table.chances[table.find(keys)] + prior * n_good)]


def _scored(documents: DataFrame, model: DataFrame, common: Broadcast[tuple[np.ndarray, np.ndarray]], name: str,
            phrases: Broadcast[np.ndarray], with_text: bool = True) -> DataFrame:
    """``documents`` with three more columns: the number of characters of ``text`` (``{name}_size``), its perplexity a character
    under a keyed model, null for texts of fewer than ORDER, and whether it holds any of ``phrases`` (``{name}_toxic``).

    ``common`` has the keys and chances of the model's most frequent n-grams. Unless ``with_text``, the column ``text`` is left out.
    """
    group, rest = _free_name("group", documents), f"{name}_rest"
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = documents.withColumn(group, F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // GROUP_BYTES + 1)))
    kept = [field for field in documents.schema if with_text or field.name != "text"]
    results = [*kept, StructField(f"{name}_size", LongType()), StructField(name, DoubleType()), StructField(f"{name}_toxic", BooleanType())]

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, chances = common.value
        table, members = table_of(keys, chances, np.ones(len(keys))), _members(phrases.value) if len(phrases.value) else None
        for batch, found in common_scores(batches, table, members):
            yield pa.record_batch({field.name: batch[field.name] for field in kept}
                                  | {f"{name}_size": found["size"], name: found["logs"], f"{name}_toxic": found["toxic"],
                                     group: batch[group], rest: found["runs"]})

    def runs_of(rows: pa.Table) -> Iterator[Text]:
        for batch in slices(pa.table({"text": pc.list_flatten(rows[rest])}).combine_chunks().to_batches(), limit=SHORT_SLICE_BYTES):
            yield text_of(batch["text"])

    def ask(rows: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *map(wanted_keys, runs_of(rows))]))
        return pa.table({"asking": pa.repeat(rows[group][0], len(keys)), "key": signed(keys)})

    def score(found: pa.Table, rows: pa.Table) -> pa.Table:
        columns = [found[column].to_numpy() if found.num_rows else np.zeros(0) for column in ("key", "chance", "weight")]
        table = table_of(columns[0].astype(np.int64).view(np.uint64), *columns[1:])
        logs = np.concatenate([np.zeros(0), *(log_chances(text, table) for text in runs_of(rows))])
        total = rows[name].to_numpy() + _row_sums(logs, np.append(0, np.cumsum(pc.list_value_length(rows[rest]).to_numpy())))
        scored = rows[f"{name}_size"].to_numpy() - ORDER + 1
        values = np.where(scored > 0, np.exp(-total / np.maximum(scored, 1)), np.nan)
        return (rows.set_column(rows.column_names.index(name), name, pa.array(values, from_pandas=True))
                .select([field.name for field in results]))

    begun = dealt.mapInArrow(begin, StructType([*results, dealt.schema[group], StructField(rest, ArrayType(StringType()))]))
    asked = begun.groupBy(group).applyInArrow(ask, "asking long, key long")
    return (asked.join(model.select("key", "chance", "weight"), "key").groupBy("asking").cogroup(begun.groupBy(group))
            .applyInArrow(score, StructType(results)))


def _by_language(known: DataFrame, value: Column, folder: str) -> tuple[DataFrame, float | None]:
    """``value`` aggregated over the rows of each language, as (language, own), and over all rows together."""
    groups = written(known.rollup("lang").agg(value.alias("own"), F.grouping("lang").alias("every")), folder)
    return (groups.where("every = 0 and lang is not null").select(F.col("lang").alias("language"), "own"),
            groups.where("every = 1").agg(F.max("own")).first()[0])


def _with_language_value(frame: DataFrame, values: tuple[DataFrame, float | None], name: str) -> DataFrame:
    """``frame`` with the value of its row's language as ``name``; other languages, and null, take that of all together."""
    own = values[0].select(F.col("language").alias(f"{name}_language"), F.col("own").alias(f"{name}_own"))
    return (frame.join(own, F.col("lang").cast("string") == F.col(f"{name}_language"), "left")
            .withColumn(name, F.coalesce(f"{name}_own", F.lit(values[1]).cast("double"))).drop(f"{name}_language", f"{name}_own"))


def _steadied(perplexity: str, typical: str, size: Column) -> Column:
    """The perplexity of the text with ``PRIOR_CHARACTERS`` typical ones added, so that a few odd letters don't condemn a short text."""
    return F.exp((size * F.ln(perplexity) + PRIOR_CHARACTERS * F.ln(typical)) / (size + PRIOR_CHARACTERS))


def with_limits(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN,
                perplexity: str = "perplexity", limit: str = "limit", with_text: bool = True) -> DataFrame:
    """``documents`` with three more columns: each text's perplexity, whether its words are toxic (``{perplexity}_toxic``),
    and the limit of its language. Unless ``with_text``, the column ``text`` is left out.

    Short texts' perplexities are drawn towards the median of trusted documents in their language.
    The limit is the ``quantile`` of the trusted documents' perplexities in the language, times
    ``margin``; languages without trusted documents, and null, take that of all trusted ones.
    """
    spark = documents.sparkSession
    folder, typical = run_folder(spark, "perplexity"), f"{limit}_typical"
    good = trusted(documents, labels)
    model = written(keyed(kneser_ney(gram_counts(good.select("text")))), f"{folder}/model")
    common = spark.sparkContext.broadcast(common_grams(model, COMMON_GRAMS))
    none, phrases = (spark.sparkContext.broadcast(keys) for keys in (np.zeros(0, dtype=np.uint64), toxic_phrases(documents, good, labels)))
    known = written(_scored(good, model, common, "perplexity", none, with_text=False).select("lang", "perplexity_size", "perplexity"), f"{folder}/trusted")
    medians = _by_language(known, F.percentile_approx("perplexity", 0.5, 10_000), f"{folder}/medians")
    known = _with_language_value(known, medians, "typical").withColumn("perplexity", _steadied("perplexity", "typical", F.col("perplexity_size")))
    limits = _by_language(known, F.percentile_approx("perplexity", quantile, 10_000) * margin, f"{folder}/limits")
    scored = _scored(documents.withColumn("text", F.col("text").cast("string")), model, common, perplexity, phrases, with_text)
    steadied = (_with_language_value(scored, medians, typical)
                .withColumn(perplexity, _steadied(perplexity, typical, F.col(f"{perplexity}_size"))).drop(typical, f"{perplexity}_size"))
    return _with_language_value(steadied, limits, limit)


def classify_quality(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Per document: doc_id, lang, perplexity, its language's limit, and ``kept``.

    ``documents`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns are
    ignored. A text is kept if its perplexity is within the limit and no word or word pair in it speaks for
    toxic text. Null, empty and very short texts have a null perplexity, which doesn't reject them, and
    without trusted text everything is kept. Repeated rows give repeated results; a null doc_id stays null.
    """
    narrow = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")
    return (with_limits(narrow, labels, quantile, margin, with_text=False)
            .withColumn("kept", _likely("perplexity", "limit")).drop("perplexity_toxic"))


def keep_likely(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """The rows of ``documents`` that ``classify_quality`` keeps, all columns unchanged."""
    perplexity, limit = _free_name("perplexity", documents), _free_name("limit", documents)
    scored = with_limits(documents, labels, quantile, margin, perplexity, limit)
    return scored.where(_likely(perplexity, limit)).select(documents.columns)


def _likely(perplexity: str, limit: str) -> Column:
    return F.coalesce(F.col(perplexity) <= F.col(limit), F.lit(True)) & ~F.col(f"{perplexity}_toxic")


def _free_name(name: str, documents: DataFrame) -> str:
    """``name`` with as many underscores as set it apart from the columns."""
    while any(column.lower().startswith(name) for column in documents.columns):
        name = f"_{name}"
    return name
