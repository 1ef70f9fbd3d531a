"""From raw documents to an encoded training corpus.

Each stage takes (spark, docs, data_dir) and works on what its predecessor kept:
toxic documents go, then those in no known language, then near copies; what is
left is sampled to a flatter mix of sources, languages and topics and encoded.

``docs`` needs the columns doc_id, text, lang and source; others, whatever their
names, pass through all stages but the last. An empty table gives an empty table.
Equal texts are judged alike in the first two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import queries
from tillscope.llm.language import (UNKNOWN, identify_language, learn_usual_lengths,
                                    train_language_model)
from tillscope.llm.mixing import sample_mix, topic, word_count
from tillscope.llm.simhash import near_copy_groups
from tillscope.llm.tables import keep_one_per_group
from tillscope.llm.toxicity import TOXIC_SCORE, toxicity_score, train_toxicity_model
from tillscope.session import fresh_dir

# A language that is less likely than all others together is no answer.
LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit.

    Null and empty texts are not toxic and stay; repeated rows stay repeated.
    """
    model = train_toxicity_model(docs, queries.table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC_SCORE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a language of the corpus explains.

    Null and empty texts and those without a letter are in no language and go.
    """
    model = learn_usual_lengths(train_language_model(docs), docs)
    found = identify_language(F.col("text"), model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = near_copy_groups(docs, queries.SHINGLE_WORDS, queries.NEAR_COPY_BITS)
    return keep_one_per_group(docs, groups, "doc_id")


def sample_to_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less.

    A null source or language is a value like any other. Documents without words
    are never drawn, and equal ids in equal cells are decided alike.
    """
    rows = docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"),
                       word_count(F.col("text")).alias("n_words"),
                       F.struct(*docs.columns).alias("doc"))
    mixed = sample_mix(rows, queries.MIX_BY, "n_words", "doc_id")
    return mixed.where("sampled").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Number and digests of each document's pieces, one row per row."""
    return queries.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("mixing", sample_to_mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each result saved before the next stage reads it."""
    docs = queries.table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"stage-{i}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
