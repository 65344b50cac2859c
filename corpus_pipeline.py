"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage reads what the one before it wrote. All but the last return the columns of
``documents``; the last places every piece of the remaining text in a training sequence.

Rows without an id are judged like others. A null text is no one's copy, holds no personal data,
costs the mix nothing and is packed like an empty one. Rows may repeat, and have further columns
of any name: all but the last stage pass these on. An empty table gives one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosopo.llm.mixing import count_words, mix_sources
from prosopo.llm.near_duplicates import near_duplicates
from prosopo.llm.packing import pack_pieces, tokenized_pieces
from prosopo.llm.personal_data import mask_personal_data
from prosopo.llm.tables import documents, stored
from prosopo.llm.toxicity import score_toxicity, train_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't reject."""
    model = train_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter("not is_toxic").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows are told apart by keys of their own, so
    different texts under one id both stay."""
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), "text", F.struct("*").dropFields("text").alias("doc")), "keyed")
    copies = near_duplicates(keyed, "key").filter("not kept").select("key")
    return keyed.join(copies, "key", "left_anti").select(*["text" if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data masked; ``n_chars`` follows the text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    sized = docs.select("doc_id", "source", count_words("text").alias("size"), F.struct("*").alias("doc"))
    taken = mix_sources(sized).filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return taken.select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in sequences of at most 2048 tokens."""
    return pack_pieces(stored(tokenized_pieces(docs), "pieces")).withColumnRenamed("id", "doc_id").drop("key")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_identifiers),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each on the written result of the last."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
