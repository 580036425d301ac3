"""From raw documents to an ordered training corpus, in five stages.

Each stage takes the documents the one before has kept, together with the
folder of the input tables, and returns documents with the same columns. The
last one adds the order in which to read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bikeflow.llm.decontamination import benchmark_matches
from bikeflow.llm.languages import language_of, train_language_models
from bikeflow.llm.lines import without_repeated_lines
from bikeflow.llm.mixing import mixed_order
from bikeflow.llm.near_duplicates import near_duplicate_groups
from bikeflow.llm.storage import sendable, stored
from bikeflow.sources.tables import read_table

#: Benchmark items of fewer words stand in many documents by chance.
LEAST_ITEM_WORDS = 5


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the input's labels name."""
    models = train_language_models(read_table(spark, sf_dir, "documents"))
    return docs.where(language_of(models, "text")["accepted"])


def with_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand elsewhere too, and documents that have nothing else."""
    kept = without_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicate_groups(docs, words=5, percent=80)
    return _without(docs, groups.where("doc_id <> component_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item of the benchmark; a few common words in a row are no sign of a copy."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(F.col("n_words") >= LEAST_ITEM_WORDS))


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number and sort the documents so that every stretch of them mixes the sources alike."""
    return mixed_order(docs).orderBy("mix_position")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    return docs.join(sendable(stored(found.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("language identification", in_known_language),
    ("line deduplication", with_new_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", in_mixed_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
