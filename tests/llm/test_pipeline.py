import random

import pytest

import corpus_pipeline as pipeline

# Made-up words; texts of them are told apart by their order.
WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "lk")]


def text(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("i", text(1, 30))], "item_id string, text string").write.parquet(root + "/benchmark.parquet")
    labels = [(k, k % 2) for k in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(root + "/labels.parquet")
    return root


def test_copies_under_repeated_and_missing_ids(spark, tables):
    rows = [(5, text(2)), (5, text(3)), (5, text(3)), (None, text(2)), (None, text(4)), (None, text(4)), (7, text(4) + " more"), (8, None), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in pipeline.drop_near_duplicates(spark, docs, tables).collect()]
    assert sorted(kept, key=str) == sorted([(5, text(2)), (5, text(3)), (7, text(4) + " more"), (8, None), (9, "")], key=str)


def test_passages_under_repeated_and_missing_ids(spark, tables):
    shared = text(10, 70)
    rows = [(1, shared), (2, text(11) + " " + shared), (3, text(12)), (3, "short"), (None, text(13)), (None, None), (4, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in pipeline.cut_repeated_passages(spark, docs, tables).collect()]
    expected = [(1, shared), (2, text(11) + " "), (3, text(12)), (3, "short"), (None, text(13)), (None, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_contaminated_texts_go_whatever_their_id(spark, tables):
    rows = [(None, text(1, 30)), (5, text(1, 30)), (5, text(20)), (None, text(21)), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in pipeline.drop_contaminated(spark, docs, tables).collect()]
    assert sorted(kept, key=str) == sorted([(5, text(20)), (None, text(21)), (6, None)], key=str)


def test_all_stages_on_documents_with_two_columns(spark, tables):
    docs = spark.createDataFrame([(k, text(k)) for k in range(40)] + [(None, text(99)), (3, "again"), (41, None)], "doc_id long, text string")
    docs.write.parquet(tables + "/documents.parquet")
    packed = pipeline.run(spark, tables).collect()
    assert packed and all(r["length"] == len(r["ids"]) for r in packed)
