"""Prepare the documents of a corpus for training: five stages, each over all that the one before kept.

Every stage takes the session, the documents and the folder of tables, and
returns a DataFrame. The first four return documents with their columns
unchanged; the last returns piece ids.

Stages set the session to pass rows to Python in small batches, as whole
documents are long: that keeps workers small beside a full JVM heap.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.language_mix import identify_languages, learn_languages
from lakeforge.llm.near_duplicates import near_duplicate_groups
from lakeforge.llm.phrase_index import contamination
from lakeforge.llm.piece_codec import encode_pieces
from lakeforge.llm.secret_scan import mask_live, scan
from lakeforge.llm.tasks import stored, without
from lakeforge.sources.tables import load_table


#: Documents that Spark passes to a Python worker at a time.
BATCH_ROWS = 1_000


def _small_batches(stage: Callable) -> Callable:
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, tables)
    return run


@_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those in which no language has half of the words."""
    found = identify_languages(docs, learn_languages(docs))
    return without(docs, found.where("lang_pred = 'und' OR score < 0.5").select("doc_id"), "doc_id")


@_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that share at least 80 % of their five-word shingles keep the one with the smallest id."""
    return without(docs, near_duplicate_groups(docs, shingle_words=5, percent=80).where("NOT kept").select("doc_id"), "doc_id")


@_small_batches
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = contamination(docs, load_table(spark, tables, "benchmark"), window=10)
    return without(docs, found.where("contaminated").select("doc_id"), "doc_id")


@_small_batches
def mask_credentials(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials that look live; examples that many sources copy stay."""
    masked = mask_live(docs, scan(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every document under the 32k-piece model in the folder that TOKENIZER_DIR names."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret masking", mask_credentials),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next one reads it."""
    docs = load_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
    return docs
