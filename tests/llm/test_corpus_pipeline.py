"""Documents with missing and repeated ids in the corpus pipeline; all texts are made up."""

import random

import corpus_pipeline


def made_up(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_one_of_each_near_duplicate_whatever_its_id(spark):
    a, b, c, d, e = map(made_up, range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, d), (None, d), (3, e), (3, e)]
    got = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (3, e)], key=str)


def test_benchmark_items_go_whatever_the_id(spark, tmp_path):
    item = made_up(9, 30)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(i, made_up(10 + i)) for i in range(20)] + [(None, made_up(40)), (5, made_up(41))]
    rows = spark.createDataFrame([*clean, (None, f"{made_up(50)} {item}"), (5, f"{item} {made_up(51)}")], "doc_id long, text string")
    got = corpus_pipeline.without_benchmark(spark, rows, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(clean, key=str)
