"""Jobs over a folder of Parquet tables: each takes ``(spark, root)``.

The tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic), ``conversations`` (conv_id, turn, role, text),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.llm.alignment import align_tokens
from larchmere.llm.decontamination import find_contamination
from larchmere.llm.licenses import scan_licenses
from larchmere.llm.near_duplicates import near_duplicates
from larchmere.llm.packing import pack_documents
from larchmere.llm.passages import repeated_passages
from larchmere.llm.suffix_index import remove_repeated_bytes
from larchmere.llm.token_counts import count_tokens, read_tokenizer, read_tokenizer_model
from larchmere.llm.toxicity import score_toxicity, train_toxicity
from larchmere.llm.url_filter import UrlRule, judge_urls
from larchmere.llm.whitening import whiten_embeddings
from larchmere.sources.tables import read_table

TOKEN_LIMIT = 512
URL_RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in 10-word passages of benchmark items."""
    found = find_contamination(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it passes the token limit."""
    return count_tokens(read_table(spark, root, "documents"), read_tokenizer("byte_bpe_50k.json"), TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, root: str, listed: DataFrame) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the table ``listed`` of hosts."""
    return judge_urls(spark, read_table(spark, root, "pages"), URL_RULES, listed)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and signatures found in each document."""
    return scan_licenses(read_table(spark, root, "documents")).drop("detections")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into training sequences of at most 4,096 tokens."""
    return pack_documents(spark, read_table(spark, root, "documents"), read_tokenizer("word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity. One document in five, by the checksum of its
    id, is held out: its label is never trained on."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return near_duplicates(spark, read_table(spark, root, "documents"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stand, perhaps edited, in an earlier document too."""
    return repeated_passages(spark, read_table(spark, root, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in 50-byte strings of earlier documents."""
    cut = remove_repeated_bytes(spark, read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Which tokens of two vocabularies cover the same bytes of each document."""
    return align_tokens(spark, read_table(spark, root, "documents"), read_tokenizer("byte_bpe_50k.json"),
                        read_tokenizer_model("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the four leading principal components. A deviation
    that passes a long is null."""
    white = whiten_embeddings(spark, read_table(spark, root, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
