"""Each operator applied to its table in a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name, and returns one row per row of its table. The
tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import fingerprints, simhash, token_files
from tillscope.llm.filter_audit import audit_texts
from tillscope.llm.html import extract_main_text
from tillscope.llm.language import identify_language, train_language_model
from tillscope.llm.mixing import sample_mix, topic, word_count
from tillscope.llm.pieces import encode_pieces
from tillscope.llm.top_products import top_products
from tillscope.llm.toxicity import TOXIC_SCORE, toxicity_score, train_toxicity_model
from tillscope.llm.urls import judge_urls
from tillscope.llm.vector_codes import compress_vectors
from tillscope.llm.vectors import near_duplicate_vectors
from tillscope.session import fresh_dir, saved

# Bits that fingerprints of near copies differ in at most, and words a shingle.
NEAR_COPY_BITS = 4
SHINGLE_WORDS = 4
END_OF_TEXT = 1
MIX_BY = ("source", "lang", "topic")
# (host, path, verdict)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(row_id: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(row_id).cast("string").cast("binary")), F.lit(folds))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids start in the token files, how many, and their checksum."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long")
                         .alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document for a flatter mix, and whether it is drawn."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", topic(F.col("text")).alias("topic"),
        word_count(F.col("text")).alias("n_words"))
    docs = saved(docs, "cells")  # texts are read and searched once
    return sample_mix(docs, MIX_BY, "n_words", "doc_id")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without navigation, adverts and markup."""
    pages = table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit that ends in the next document's beginning."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    pairs = fingerprints.with_next(docs, "doc_id", {
        "text": F.col("text"), "own": fingerprints.fingerprint(F.col("text"))}, ranges)
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half),
                      F.substring("next_text", F.lit(1), half))
    rows = (pairs.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"),
                         "own", "next_own")
            .withColumn("new", fingerprints.fingerprint(F.col("edited")))
            .withColumns({f"{c}_moments": fingerprints.moments(F.col(c))
                          for c in ("own", "new", "next_own")}))
    own, new = F.col("own"), F.col("new")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_hex(own).alias("fingerprint"),
        fingerprints.fingerprint_hex(new).alias("edited_fingerprint"),
        fingerprints.likeness(own, new, F.col("own_moments"), F.col("new_moments"))
        .alias("near_edited"),
        fingerprints.likeness(own, F.col("next_own"), F.col("own_moments"),
                              F.col("next_own_moments")).alias("near_next"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned without the held-out fold."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    model = train_toxicity_model(docs, labels)
    return (docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                        toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by context trees learned without the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.where(fold("doc_id", 4) != 2))
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_copy_groups(table(spark, data_dir, "documents"), SHINGLE_WORDS,
                                    NEAR_COPY_BITS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of every document's pieces and of the text they decode to."""
    return encoded(table(spark, data_dir, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    pieces = docs.select("doc_id", encode_pieces(
        F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("p"))
    return pieces.select(
        "doc_id", F.size("p.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("p.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("p.decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("p.ends", F.lit(-1)), F.lit(0)).alias("n_bytes"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every 50th one."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order of running them."""
    return audit_texts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all that share its label."""
    coded = compress_vectors(table(spark, data_dir, "embeddings"))
    rows = saved(coded.rows, "codes")
    errors = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (rows.join(errors, F.col("label").eqNullSafe(F.col("_label")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error",
                    "label_error", F.lit(coded.digest()).alias("codebooks_sha256")))
