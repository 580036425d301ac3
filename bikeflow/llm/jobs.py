"""Jobs over whole corpus tables: each takes a session and the tables' folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bikeflow.llm.alignment import align_tokens
from bikeflow.llm.chat import format_conversations, read_conversations
from bikeflow.llm.decontamination import benchmark_matches
from bikeflow.llm.languages import language_of, train_language_models
from bikeflow.llm.licenses import license_notices
from bikeflow.llm.lines import without_repeated_lines
from bikeflow.llm.mixing import mixed_order
from bikeflow.llm.near_duplicates import near_duplicate_groups
from bikeflow.llm.neighbours import nearest_neighbours
from bikeflow.llm.pages import main_texts
from bikeflow.llm.passages import remove_repeated_passages
from bikeflow.llm.tokens import token_counts
from bikeflow.sources.tables import read_table


def grouped_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity 0.9 or more."""
    return near_duplicate_groups(read_table(spark, base, "documents"), words=3, percent=90)


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once 50-word passages of earlier documents are gone, as a digest."""
    kept = remove_repeated_passages(read_table(spark, base, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_with_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and return sizes and digests of what was read."""
    read = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def main_text_of_pages(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page and its length."""
    return main_texts(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest are marked as held out."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = train_language_models(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language_of(models, "text").alias("predicted"))
    return predicted.select("doc_id", "held_out", "predicted.*")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many tokens of the 32,000-piece vocabulary in TOKENIZER_DIR each document takes."""
    return token_counts(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def documents_in_mixed_order(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document when sources are mixed by the square root of their size."""
    return mixed_order(read_table(spark, base, "documents")).select("doc_id", "source", "mix_block", "mix_position")


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that stand elsewhere too."""
    return without_repeated_lines(read_table(spark, base, "documents")).select("doc_id", "text", "n_removed")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def aligned_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies in TOKENIZER_DIR cover each document together, as a digest."""
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, base, "documents"), a_file, b_file)
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256))
    return aligned.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def documents_with_license_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices of every document: their number, place and labels."""
    found = license_notices(read_table(spark, base, "documents"))
    phrases = F.filter("notices", lambda n: n["is_phrase"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda n: n["word"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
