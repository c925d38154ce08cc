"""Turns raw documents into a clean, tokenised training corpus, one written stage after another.

    run(spark, root).write.parquet(target)

Each stage takes the documents that the stage before kept and returns documents with the same
columns; the last returns their tokens. Stages are written as Parquet in the session's shared scratch
folder, so a later failure doesn't repeat them.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladderlake.llm import bpe, contamination, jaccard, language, lines
from ladderlake.llm.frames import settled, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the languages, such as empty ones."""
    return without(docs, language.identify_language(docs).filter("NOT accepted"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of three lines that an earlier document has, and drops documents emptied by it."""
    cut = lines.remove_repeated_lines(docs)
    return (cut.filter("n_removed = 0 OR trim(text) != ''").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group of copies and near copies."""
    return without(docs, jaccard.similar_documents(docs, percent=80, size=5).filter("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without(docs, contamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    encoded = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` under `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
