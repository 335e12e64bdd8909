"""From raw documents to a token corpus: filter, de-duplicate, interleave and encode, stage by stage.

Every stage is a function of (spark, docs, base_dir). Its result is written as Parquet and read again as the
next stage's documents, so a run can be taken up after any stage and no plan spans two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import language_id, mixing, near_texts, quality, token_codec

#: Documents whose best language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5

#: Documents are near duplicates when they share this percentage of their runs of so many words.
NEAR_PERCENT = 80
NEAR_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    model = language_id.fit(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    known = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return docs.join(known.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model does not accept."""
    scored = quality.classify(spark, docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_texts.near_duplicates(docs, NEAR_PERCENT, NEAR_WORDS)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the documents into an order that weights every source by the square root of its size."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`doc_id`, `ids` and `position` of every document; sorted by `position`, they are in the mixed order.

    Files are read in any order, so the place that a row has in the stored table `docs` goes with it: the number
    of its part, of the part's file and of its row there.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("int")
    place = F.struct(
        number(r"^part-(\d+)").alias("part"),
        F.coalesce(number(r"-c(\d+)"), F.lit(0)).alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return token_codec.encode(docs.withColumn("position", place), keep=["position"])


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of `base_dir`; the stages' tables stay in a new shared folder."""
    path = session.new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
