import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larchmere.llm import suffix_index
from larchmere.llm.suffix_index import SuffixFamily, remove_repeated_bytes


def brute_force(rows, length=50):
    """What stays of each text when every string is looked up in a dictionary."""
    first = defaultdict(lambda: 1 << 62)
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1):
            first[t[p : p + length]] = min(first[t[p : p + length]], i)
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < i:
                gone[p : p + length] = True
        runs = np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1)
        out.append((i, len(t), int(gone.sum()), int(runs), np.frombuffer(t, np.uint8)[~gone].tobytes()))
    return sorted(out)


def made_up_texts(seed, n):
    """Texts made up of shared and own passages, with copies, periodic runs and odd rows."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 9))) for _ in range(300)]
    shared = [" ".join(rnd.choices(words, k=rnd.randint(5, 30))) for _ in range(12)]
    texts = [None, "", "short", "word " * 3000, "a" * 500, "word " * 200 + "a" * 60]
    while len(texts) < n:
        parts = [rnd.choice(shared) if rnd.random() < 0.5 else " ".join(rnd.choices(words, k=rnd.randint(1, 25))) for _ in range(rnd.randint(1, 6))]
        texts.append(rnd.choice(texts) if rnd.random() < 0.15 else rnd.choice(["", " ", "x"]).join(parts))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("crowded", [2000, 5])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_index, "_CROWDED", crowded)
    monkeypatch.setattr(suffix_index, "_BATCH", 40)
    rows = made_up_texts(3, 250)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, order string, place int")
    got = [(*r[:4], bytes(r[4])) for r in remove_repeated_bytes(spark, docs.repartition(5)).collect()]
    assert sorted(got) == brute_force(rows)


def test_equal_and_null_ids_do_not_precede_each_other(spark):
    text = "a passage that is long enough to be found again in another document"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text + "!"), (4, text), (9, None)], "doc_id long, text string")
    found = {(r["doc_id"], r["n_bytes"]): r["n_removed"] for r in remove_repeated_bytes(spark, docs).collect()}
    assert found == {(None, len(text)): len(text), (4, len(text) + 1): 0, (4, len(text)): 0, (9, 0): 0}
    assert remove_repeated_bytes(spark, docs.limit(0)).count() == 0


def test_levels_stay_few_and_keep_every_string():
    rnd, family, seen = np.random.default_rng(1), SuffixFamily(20), {}
    for order in range(64):
        text = rnd.integers(0, 2, 60).astype(np.uint8)
        position = np.arange(41)
        strings = [text[p : p + 20].tobytes() for p in position]
        assert family.add(text, position, np.full(41, order)).tolist() == [seen.get(s, order) < order for s in strings]
        for s in strings:
            seen.setdefault(s, order)
    assert len(family.levels) <= 7
    assert sum(len(level.suffix) for level in family.levels) >= len(seen)


def test_each_byte_is_kept_or_removed(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    out = remove_repeated_bytes(spark, docs)
    assert out.count() == docs.count()
    assert out.where(F.col("n_bytes") != F.col("n_removed") + F.length("kept")).count() == 0


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    rows = [(k, f"line {k} " + "the same sixty bytes stand in every one of these short texts") for k in range(50)]
    remove_repeated_bytes(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert shuffled() <= before
