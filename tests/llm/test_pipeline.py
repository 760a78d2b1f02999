"""The corpus pipeline on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, _row int"
LEAK = "A tank of 500 litres loses three litres every hour while Peter fills it with nine litres. When is it full?"


@pytest.fixture()
def stage_rows(spark, tmp_path):
    """Runs the pipeline over rows and gives each stage's result."""
    def run(rows):
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        docs, results = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{name}")
            results[name] = docs.collect()
        whole = corpus_pipeline.run(spark, str(tmp_path)).collect()
        assert sorted(map(str, whole)) == sorted(map(str, results["shards"]))
        return results
    return run


def test_every_stage_takes_effect(stage_rows):
    rng = random.Random(1)
    texts = {i: " ".join("".join(rng.choices("etaoins", k=5)) for _ in range(30)) for i in range(40)}
    texts |= {50: texts[3], 51: texts[3] + " end", 52: f"He asked. {LEAK} Nobody knew.", 53: None, 54: "", 55: "12 34"}
    rows = [(i, t, None if i == 5 else "en", f"s{i % 2}", i) for i, t in texts.items()]
    got = {name: {r["doc_id"] for r in result} for name, result in stage_rows([*rows, rows[7]]).items()}
    assert got["language"] == {*range(40), 50, 51, 52}
    assert len(got["near_duplicates"]) == 41 and len(got["near_duplicates"] & {3, 50, 51}) == 1
    assert got["benchmark_leaks"] == got["near_duplicates"] - {52}
    assert got["mix"] == got["shards"] <= got["benchmark_leaks"]


def test_missing_languages_are_filled_and_columns_stay(stage_rows):
    results = stage_rows([(i, "these are words " * i, "en" if i % 2 else None, None, i) for i in range(1, 20)])
    assert {r["lang"] for r in results["language"]} == {"en"}
    assert all(r["_row"] == r["doc_id"] for r in results["shards"]) and "shard" in results["shards"][0]


def test_no_documents(stage_rows):
    assert all(result == [] for result in stage_rows([]).values())


def test_each_language_is_told_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "the weather is fine", "en", "s", 1)], COLUMNS)
    plan = corpus_pipeline.with_known_language(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
