"""Each stage of the corpus pipeline, and all of them, over made-up documents."""

import random

import corpus_pipeline
from tests.llm.corpus import make_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_number int"


def documents(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang, f"s{i % 7}", 0, 5) for i, lang in enumerate(["aa", "bb"] * 20)]
    secret = "Zk9" * 9  # made up
    rows += [(50, rows[0][1], "aa", "s1", 0, 5), (51, "12 34", "aa", "s1", 0, 5), (52, None, None, None, None, None),
             (53, f"{text('aa')} {secret}", None, "s2", 0, 5)]
    return spark.createDataFrame(rows, DOCS), secret


def test_all_stages(spark, tmp_path):
    docs, secret = documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, docs.where("doc_id = 3").first().text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r[0] for r in kept.select("doc_id").collect()} == {*range(40), 50, 53}
    masked = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, kept, str(tmp_path)).collect()}
    assert secret not in masked[53].text and masked[53].text.endswith("[secret]") and masked[0].text == docs.first().text
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) == {*range(40), 53} - {3} and all(r.exact and r.n_tokens == len(r.packed_ids) // 4 for r in result.values())


def test_odd_rows_pass_all_stages(spark, tmp_path):
    rows = [(i, t, "aa", None, None, None) for i, t in make_documents(count=30)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert 0 < corpus_pipeline.run(spark, str(tmp_path)).count() < len(rows)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "one two")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
