"""Each operator applied to the stored tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.decontamination import hit_words, is_contaminated, mark_passages
from isotherm.llm.embedding_links import link_embeddings
from isotherm.llm.language import identify_language, is_held_out, learn_profiles
from isotherm.llm.language_model import score_documents
from isotherm.llm.mixing import mix_sources
from isotherm.llm.near_duplicates import group_near_duplicates
from isotherm.llm.private_data import KINDS, count_kind, find_private_data, learn_patterns, spans_text
from isotherm.llm.token_counts import count_tokens
from isotherm.llm.token_files import read_token_files, write_token_files
from isotherm.llm.urls import Rule, filter_urls
from isotherm.llm.vector_search import nearest_neighbours
from isotherm.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_level_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, byte_level_tokenizer(), max_tokens=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to token-id files and read back: place, length and checksum of its ids."""
    path = scratch_path(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path, byte_level_tokenizer(), end_id=2)
    return read_token_files(spark, path, with_ids=False)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in 13-word passages of the benchmark, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_passages(docs, table(spark, data_dir, "benchmark"), window=13)
    return marked.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted by profiles that four fifths of them taught."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", is_held_out().alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    predicted = identify_language(docs.select("doc_id", "text", "held_out"), profiles)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with sources weighing 1, 2, 3 in turn."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


# Which parts of the web a crawl keeps: national and language sections are decided apart from their domains.
CRAWL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or through its aliases."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return filter_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 per cent alike, and the one kept of each."""
    return group_near_duplicates(table(spark, data_dir, "documents"), percent=85, width=5)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is at least 0.95."""
    return link_embeddings(table(spark, data_dir, "embeddings"), least_cosine=0.95)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows.where("vec_id % 100 = 0"), rows, k=10)


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is under a word-pair model of the whole corpus."""
    return score_documents(table(spark, data_dir, "documents"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by format, and places learnt from contexts."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_private_data(docs, learn_patterns(docs))
    counts = [count_kind("format_spans", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spans_text(F.col("format_spans")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.concat("format_spans", "learnt_spans")).alias("spans"),
    )
