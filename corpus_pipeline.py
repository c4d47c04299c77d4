"""From raw documents to packed training sequences.

STAGES names the steps in order. Each takes (spark, documents, folder of tables) and returns the
documents that go on, with the columns they came with; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verilake.llm.jaccard_join import one_of_each_group
from verilake.llm.language_model import keep_likely
from verilake.llm.line_quality import keep_good, train_field
from verilake.llm.packing import best_fit_packing
from verilake.llm.pieces import read_added_tokens, vocabulary_path
from verilake.llm.queries import RANKS, TOKENIZER
from verilake.llm.staging import run_folder, written
from verilake.llm.suffix_dedup import cut_repeated_bytes


def likely_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a model of trusted text finds too unlikely for their language."""
    return keep_likely(documents, spark.read.parquet(f"{folder}/labels.parquet"))


def good_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the base rules or are mostly boilerplate.

    The labelling of lines is learnt from the folder's documents, as few bad ones are left by now.
    """
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    return keep_good(documents, train_field(labelled, spark.read.parquet(f"{folder}/labels.parquet")))


def single_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each_group(documents)


def fresh_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has too. 50 words take about 200 bytes or more, so longer passages are found whole."""
    return cut_repeated_bytes(documents, window=200)


def packed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return best_fit_packing(documents, vocabulary_path(RANKS), added=read_added_tokens(vocabulary_path(TOKENIZER)))


STAGES = [
    ("quality classifier", likely_text),
    ("quality rules", good_lines),
    ("near-duplicates", single_copies),
    ("repeated passages", fresh_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents, each one's result written and read again."""
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    place = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        frame = written(stage(spark, frame, folder), f"{place}/{number}")
    return frame
