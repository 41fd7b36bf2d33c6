"""Turns raw documents into token-id files: the stages of the training-data pipeline in order.

Each stage takes what the one before it kept. All but the last return the columns
of ``documents``; every result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.carry import bring_back, set_aside
from isotherm.llm.decontamination import remove_passages
from isotherm.llm.language import UNKNOWN, identify_language, learn_profiles, mark_letters
from isotherm.llm.mixing import mix_sources, take_copies
from isotherm.llm.near_duplicates import group_near_duplicates
from isotherm.llm.queries import byte_level_tokenizer, table
from isotherm.llm.token_files import read_token_files, write_token_files
from isotherm.operators.joins import measured
from isotherm.session import cut_lineage, scratch_path

# Documents whose word shingles are this much alike are copies of each other, in per cent.
NEAR_DUPLICATE_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: those without text or letters.

    Where no document is labelled there are no languages to tell apart, and all texts with letters stay.
    """
    profiles = cut_lineage(learn_profiles(docs))
    if profiles.isEmpty():
        return bring_back(mark_letters(set_aside(docs, ["text"])).where("has_letters"), docs, ["text"])
    predicted = identify_language(set_aside(docs, ["text"]), profiles)
    return bring_back(predicted.where(F.col("lang_pred") != UNKNOWN), docs, ["text"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; rows without an id have no group and stay."""
    rows = group_near_duplicates(docs, percent=NEAR_DUPLICATE_PERCENT).where("doc_id is not null").groupBy("doc_id")
    ids = cut_lineage(rows.agg(F.max("kept").alias("kept"), F.count("*").alias("n")))
    # Most texts stay where they are: only ids that go or repeat are looked up.
    once = docs.join(measured(ids.where("not kept or n > 1").select("doc_id")), "doc_id", "left_anti")
    repeated = docs.join(measured(ids.where("kept and n > 1").select("doc_id")), "doc_id", "left_semi")
    return once.select(*docs.columns).union(repeated.dropDuplicates(["doc_id"]).select(*docs.columns))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops contaminated documents and cuts smaller benchmark passages out of the others."""
    cleaned = remove_passages(docs, table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their target weights."""
    used = ["doc_id", "source", "text"]
    return bring_back(take_copies(mix_sources(set_aside(docs, used))), docs, used)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Stores the mix as token-id files and returns what they hold, document by document."""
    path = scratch_path(spark, "training_tokens")
    write_token_files(docs, path, byte_level_tokenizer(), end_id=2)
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
