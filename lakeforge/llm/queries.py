"""The text operators applied to the tables of a folder, one function for each job.

Every function takes the session and the folder, reads whole tables and
returns a DataFrame with one digest row per document, page or query vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.balanced_ring import assign_shards
from lakeforge.llm.html_text import extract_main_text
from lakeforge.llm.language_mix import identify_languages, learn_languages
from lakeforge.llm.near_duplicates import near_duplicate_groups
from lakeforge.llm.phrase_index import contamination
from lakeforge.llm.piece_codec import encode_pieces
from lakeforge.llm.quality import document_statistics, learn_quality, score_quality
from lakeforge.llm.secret_scan import COPY, scan, span_list
from lakeforge.llm.tasks import stored
from lakeforge.llm.toxicity import learn_lexicon, score_toxicity
from lakeforge.llm.vector_search import nearest_vectors
from lakeforge.sources.tables import load_table

#: A fifth of all documents, by checksum of the id, is held out: models never learn from it.
HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"
#: The quality model has a third of its own.
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 3 = 1"


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: at least 80 % of two-word shingles in common."""
    return near_duplicate_groups(load_table(spark, tables, "documents"), shingle_words=2, percent=80)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page and its length."""
    text = extract_main_text(load_table(spark, tables, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt to 40 shards whose row counts differ by one at most."""
    return assign_shards(load_table(spark, tables, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by models that learn from the documents not held out."""
    docs = load_table(spark, tables, "documents")
    return identify_languages(docs, learn_languages(docs.where(f"NOT {HELD_OUT}"))).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "languages")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document under the 32k-piece model in the folder that TOKENIZER_DIR names, and whether they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(load_table(spark, tables, "documents"), model)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, by a lexicon learned from labelled documents not held out."""
    docs = load_table(spark, tables, "documents")
    labels = load_table(spark, tables, "labels").select("doc_id", "toxic").where(f"NOT {HELD_OUT}")
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, lexicon).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans with those of live values found elsewhere, and how many look live or copied."""
    found = scan(load_table(spark, tables, "documents"))
    number = lambda field, value: F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")
    base = span_list(F.filter("secrets", lambda s: s["kind"] != COPY))
    return found.select(
        "doc_id", *(number("kind", k).alias(f"n_{k}") for k in ("assign", "access", "hex")), F.sha2(base, 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"), number("verdict", "live").alias("n_live"), number("verdict", "example").alias("n_example"))


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = load_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items."""
    found = contamination(load_table(spark, tables, "documents"), load_table(spark, tables, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated", F.size("near_item_ids").cast("long").alias("n_near_items"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, by a model that learns from labelled documents not held out."""
    statistics = stored(document_statistics(load_table(spark, tables, "documents")), "statistics")
    labels = load_table(spark, tables, "labels").select("doc_id", "quality").where(f"NOT {QUALITY_HELD_OUT}")
    model = learn_quality(statistics.join(labels, "doc_id"))
    return score_quality(statistics, model).select("doc_id", F.expr(QUALITY_HELD_OUT).alias("held_out"), "score", "predicted")
