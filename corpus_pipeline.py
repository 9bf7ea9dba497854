"""Turn a table of documents into packed training sequences.

The stages run in order, each on all that the one before it kept. ``run`` takes
the folder of Parquet tables that ``larchmere.llm.jobs`` describes; with its
``labels`` the toxicity model is trained, and its ``benchmark`` passages are kept
out of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larchmere.llm.decontamination import find_contamination
from larchmere.llm.linking import stored
from larchmere.llm.near_duplicates import near_duplicates
from larchmere.llm.packing import pack_documents
from larchmere.llm.passages import cut_passages, repeated_passages
from larchmere.llm.token_counts import read_tokenizer
from larchmere.llm.toxicity import score_toxicity, train_toxicity
from larchmere.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are likelier harmless than toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least id.
    Of rows with one id and text, one stays."""
    rows = docs.withColumn("_place", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _text_hash().alias("hash")))
    groups = near_duplicates(spark, rows.select("_place", "text"), key="_place").groupBy("_place").agg(
        F.count("*").alias("copies"), F.first("component_id").alias("least"))
    single = rows.join(groups.where("copies > 1 OR least != _place").select("_place"), "_place", "left_anti")
    repeated = rows.join(groups.where("copies > 1 AND least = _place").select("_place"), "_place").dropDuplicates(["_place"])
    return single.unionByName(repeated).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; a document with nothing
    else in it goes. Documents whose id is missing or not their own are told
    apart by their text, and have no fixed place in the order."""
    own, by_text = F.col("doc_id").cast("long"), F.xxhash64("doc_id", _text_hash())
    shared = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("_shared"))
    if shared.isEmpty():
        rows = docs.withColumn("_key", F.coalesce(own, by_text))
    else:
        own = F.when(F.col("_shared").isNull(), own)
        rows = docs.join(shared, "doc_id", "left").withColumn("_key", F.coalesce(own, by_text)).drop("_shared")
    passages = repeated_passages(spark, rows, key="_key")
    cut = cut_passages(rows, passages.select("_key", "start", "end"), key="_key")
    emptied = passages.select("_key").distinct().withColumn("_cut", F.lit(True))
    has_words = F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")
    kept = cut.join(emptied, "_key", "left").where(F.col("_cut").isNull() | has_words)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = docs.withColumn("_text", _text_hash())
    found = find_contamination(spark, rows, read_table(spark, sf_dir, "benchmark"), key="_text")
    return rows.join(found.where("n_hit > 0").select("_text").distinct(), "_text", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of token ids."""
    return pack_documents(spark, docs, read_tokenizer("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, storing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
