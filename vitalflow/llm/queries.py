"""Jobs over a folder of text tables, one per operator, with production parameters.

Each takes (spark, tables_dir) and returns one result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import fingerprints as prints
from vitalflow.llm import html_text, lexicon_bpe, mixing, near_dedup, packing, quality, sharding, token_counts, topk_search, toxicity
from vitalflow.llm.labelled import is_held_out
from vitalflow.llm.ranks import next_below
from vitalflow.session import checkpointed
from vitalflow.sources.tables import read_table

SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
SHARDS = 40
SEQUENCE_TOKENS = 1024
END_ID = 2
QUALITY_CUT = 0.7
NEAR_BITS = 3
TOXIC_CUT = 0.5


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, 2 bits apart at most."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors of greatest integer inner product for every 50th vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, tables_dir, "embeddings").filter(topk_search.is_finite("embedding")).select("vec_id", whole.alias("vector"))
    found = topk_search.search(topk_search.build_index(vectors, "vec_id", "vector"), vectors.filter("vec_id % 50 = 0"), 5, "vec_id", "vector")
    return found.select("query_id", "rank", F.col("key").alias("vec_id"), "score")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated quality of every document; labels are learned from rows not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are.

    The edit puts the beginning of the next document in place of the text's second half;
    documents follow each other by falling doc_id, which is unique, in a circle. For every
    20th doc_id, ``n_near`` counts the other documents within 3 bits; for the rest it is null.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.select("doc_id", F.char_length("text").alias("n_chars"))
    order = checkpointed(next_below(docs, "doc_id").join(sizes, "doc_id"))
    # Both joins read the same shuffled texts; besides them only the heads move.
    asked = order.select(F.col("next").alias("doc_id"), F.col("doc_id").alias("asked_by"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))
    heads = docs.join(asked, "doc_id").select("asked_by", "half", F.expr("left(text, half)").alias("head"))
    edited = docs.join(heads, F.col("doc_id") == F.col("asked_by")).withColumn("edited", F.expr("concat(left(text, char_length(text) - half), head)"))
    versions = F.array(F.struct(F.lit(0).alias("edit"), F.lit("").alias("sha256"), F.col("text")),
                       F.struct(F.lit(1).alias("edit"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("sha256"), F.col("edited").alias("text")))
    marked = prints.fingerprints(edited.select("doc_id", F.explode(versions).alias("v")).select("doc_id", "v.*"), ["doc_id", "edit", "sha256"])
    pairs = checkpointed(marked.groupBy("doc_id").agg(F.max("sha256").alias("edited_sha256"), *[
        F.max(F.when(F.col("edit") == edit, F.col(f))).alias(f"{name}{f}") for edit, name in ((0, ""), (1, "edited_")) for f in ("f0", "f1")]))
    after = pairs.select(F.col("doc_id").alias("next"), F.col("f0").alias("next_f0"), F.col("f1").alias("next_f1"))
    own, edit, following = ([F.col(f"{name}f0"), F.col(f"{name}f1")] for name in ("", "edited_", "next_"))
    near = prints.near_counts(pairs.where("doc_id % 20 = 0"), pairs, NEAR_BITS).withColumn("n_near", F.col("n_near") - 1)
    return order.join(pairs, "doc_id").join(after, "next").join(near, "doc_id", "left").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", prints.as_hex(*own).alias("fingerprint"), prints.as_hex(*edit).alias("edited_fingerprint"),
        prints.likeness(own, edit).alias("near_edited"), prints.likeness(own, following).alias("near_next"), "n_near")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix with weights 5, 2, 1 and 150% of all words."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, max_repeats=2)
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to 40 shards of one mixture, row counts at most one apart."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave_into_shards(rows, SHARDS).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences, byte-level BPE ids and end id 2."""
    pieces = packing.tokenize_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def encoded_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    file = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    encoded = lexicon_bpe.encode(docs, lexicon_bpe.build_lexicon(docs, file), file, with_decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram tokens of every document."""
    tokens = token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return read_table(spark, tables_dir, "documents").select("doc_id", tokens.alias("n_tokens"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every toxicity category for every document."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_scores(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.toxic").alias("score"), F.col("p.repeated_abuse").alias("repeated_abuse"),
                         (F.col("p.toxic") >= TOXIC_CUT).cast("int").alias("predicted"))
