"""From raw documents to packed training sequences.

Five stages run one after the other over whatever the stage before kept: documents of low
quality go, toxic documents go, one document of each near-duplicate group stays, sources
are mixed to their target weights, and the mix is packed into sequences. Every stage is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import mixing, near_dedup, packing, quality, toxicity
from vitalflow.llm.queries import END_ID, MIX_SHARE, QUALITY_CUT, SEQUENCE_TOKENS, SOURCE_WEIGHTS, TOXIC_CUT, tokenizer_file
from vitalflow.session import new_work_dir
from vitalflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose calibrated quality reaches the cut."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= QUALITY_CUT)


def keep_not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are less likely toxic than the cut."""
    chain = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity.toxicity_scores(F.col("text"), chain)["toxic"] < TOXIC_CUT)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id in each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, up to twice."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS, MIX_SHARE, max_repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.tokenize_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_not_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one made."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
