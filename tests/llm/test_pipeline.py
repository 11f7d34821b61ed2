"""The corpus pipeline over small made-up tables with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from paysift.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, row string"
ITEM = "A red kite flew over the old stone bridge while seven children counted slow boats below"


def prose(n: int) -> str:
    """Made-up text without runs that another number's text has."""
    return " ".join(f"{'abcdefghij'[(n * k + k) % 10]}{'klmnopqrst'[(n + k * k) % 10]}ow{chr(97 + n % 26)}{chr(97 + k % 26)}"
                    for k in range(1, 60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, prose(n), "en", "ab"[n % 2], "x") for n in range(40)]
    rows += [(50, prose(3), "en", "a", "x"), (50, prose(3), "en", "a", "x"), (None, prose(4), None, None, None),
             (51, f"{prose(60)} {ITEM} {prose(61)}", "en", "b", "x"), (52, "", "en", "a", "x")]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def read(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    docs = read(spark, folder)
    kept = corpus_pipeline.one_of_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(texts) == sorted({r.text for r in docs.collect()})


def test_only_documents_with_benchmark_items_go(spark, folder):
    docs = read(spark, folder)
    kept = corpus_pipeline.without_benchmarks(spark, docs, folder)
    assert docs.exceptAll(kept).select("doc_id").collect() == [(51,)]
    assert kept.count() == docs.count() - 1


def test_mix_and_shards_keep_whole_rows(spark, folder):
    docs = read(spark, folder)
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert mixed.distinct().exceptAll(docs.distinct()).isEmpty()
    shards = corpus_pipeline.sharded(spark, docs, folder)
    assert shards.select(docs.columns).exceptAll(docs).isEmpty()
    assert shards.count() == docs.count() == shards.select("shard", "slot").distinct().count()


def test_empty_table_stays_empty(spark, folder, tmp_path):
    read(spark, folder).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_kept_do_not_depend_on_file_names(spark, folder, tmp_path):
    read(spark, folder).where("doc_id is not null").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    renamed, docs = read(spark, str(tmp_path)), read(spark, folder).where("doc_id is not null")
    docs.write.parquet(f"{tmp_path}/again.parquet")
    docs = spark.read.parquet(f"{tmp_path}/again.parquet")
    for stage in (corpus_pipeline.one_of_near_copies, corpus_pipeline.mixed_sources):
        first, second = stage(spark, docs, folder), stage(spark, renamed, folder)
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_mix_takes_the_copies_that_the_operator_counts(spark, folder, tmp_path):
    """Uneven sources: one is repeated, one is cut short, one has no words."""
    rows = [(n, prose(n), "en", source, "x") for n in range(60) for source in ("a" if n < 40 else "b",)]
    rows += [(70, " ", "en", "a", "x"), (71, None, "en", "c", "x"), (None, prose(70), "en", None, "x"), (5, prose(5), "en", "a", "x")]
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    docs = read(spark, str(tmp_path))
    sized = docs.select("doc_id", "source", "text", mixing.word_count("text").alias("size"))
    counted = {}
    for r in mixing.mix(sized).collect():
        counted[r.source] = counted.get(r.source, 0) + r.copies
    taken = corpus_pipeline.mixed_sources(spark, docs.withColumnRenamed("row", "copies"), folder)
    assert {r["source"]: r["count"] for r in taken.groupBy("source").count().collect()} == {s: n for s, n in counted.items() if n}
    assert max(r["count"] for r in taken.where("source = 'b'").groupBy("doc_id").count().collect()) > 1
