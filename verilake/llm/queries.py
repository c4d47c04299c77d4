"""The corpus operators applied to a folder of tables, with the parameters for production.

Each function takes (spark, folder), reads whole tables from ``{folder}/{table}.parquet`` and
returns a DataFrame. Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.llm.bpe import encode_and_decode
from verilake.llm.html_text import extract_text, train_extractor
from verilake.llm.jaccard_join import near_duplicates
from verilake.llm.language_model import classify_quality
from verilake.llm.license_scan import scan_licenses
from verilake.llm.line_dedup import drop_common_lines
from verilake.llm.line_quality import line_quality, train_field
from verilake.llm.packing import best_fit_packing
from verilake.llm.pieces import read_added_tokens, vocabulary_path
from verilake.llm.substring_dedup import remove_repeated_words
from verilake.llm.suffix_dedup import remove_repeated_bytes
from verilake.llm.topk_search import exact_top_k

RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words outside repeated 13-word passages: counts and a digest of what is kept."""
    return remove_repeated_words(_table(spark, folder, "documents"), window=13).drop("kept_text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents, with their place and coverage."""
    return scan_licenses(_table(spark, folder, "documents"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes outside repeated 400-byte strings: counts and a digest of what is kept."""
    return remove_repeated_bytes(_table(spark, folder, "documents"), window=400).drop("kept")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of each document, and whether enough of it is content."""
    documents = _table(spark, folder, "documents")
    return line_quality(documents, train_field(documents, _table(spark, folder, "labels")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 75 percent or more."""
    return near_duplicates(_table(spark, folder, "documents"), width=5, percent=75)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages")
    return extract_text(pages, train_extractor(pages))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return exact_top_k(_table(spark, folder, "embeddings"), every=20, k=20, scale=64)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    return encode_and_decode(_table(spark, folder, "documents"), vocabulary_path(RANKS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return best_fit_packing(_table(spark, folder, "documents"), vocabulary_path(RANKS), capacity=2048,
                            added=read_added_tokens(vocabulary_path(TOKENIZER)))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether its language allows it."""
    return classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: counts and a digest of what is kept."""
    kept = drop_common_lines(_table(spark, folder, "documents"), least_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
