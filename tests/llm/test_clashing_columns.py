"""Every operator and stage keeps callers' columns, whatever their names, and handles empty, NULL and repeated rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from isotherm.llm.mixing import mix_sources, take_copies
from isotherm.llm.urls import Rule, filter_urls

# Names that operators give to columns of their own.
NAMES = """whole extra bucket pick source_key size copies taken copy shared own address carried host score lang_pred has_letters
n_words hit_spans hit_items n_tokens n_bytes n_chars text_id digest signature shard frame kept component_id n_shingles place""".split()
WORDS = " ".join(f"word{k}" for k in range(40))
ROWS = [(1, WORDS, "en", "a"), (2, WORDS, "en", "a"), (3, None, None, None), (4, "", "de", "b"), (5, "etwas Text " * 9, "de", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([*ROWS, ROWS[-1]], "doc_id long, text string, lang string, source string")
    return rows.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES if name != "n_chars"}).withColumn("n_chars", F.length("text"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "never seen " * 9)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_their_input_columns(spark, docs, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    got = stage(spark, docs, data_dir)
    assert got.columns == docs.columns
    given = {tuple(row) for row in docs.collect()}
    rows = got.collect()
    assert rows and {tuple(row) for row in rows} <= given
    assert stage(spark, docs.limit(0), data_dir).isEmpty()


def test_tokens_are_written_for_any_columns(spark, docs, data_dir):
    assert corpus_pipeline.write_tokens(spark, docs, data_dir).count() == docs.count()


def test_mix_and_url_filter_keep_other_columns(docs):
    mixed = mix_sources(docs)
    added = {"size", "source_size", "target", "copies", "taken"}
    for result in (mixed, take_copies(mixed), filter_urls(docs.withColumn("url", F.lit("http://a.b/c")).withColumn("html", F.lit("")), [Rule("block", "b", "/")])):
        kept = [name for name in NAMES if name in result.columns and name not in {*added, "host", "n_chars"}]
        assert len(kept) >= len(NAMES) - 6
        assert all(row[name] == f"{name}{row.doc_id}" for row in result.collect() for name in kept)
