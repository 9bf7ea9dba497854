import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larchmere.llm.fingerprints import compare_versions
from larchmere.llm.licenses import LICENSES, WORDINGS, scan_licenses, signature_rules
from larchmere.llm.toxicity import fit, score_toxicity, train_toxicity
from larchmere.llm.url_filter import UrlRule, build_cascade, in_cascade, judge_urls


def test_no_key_of_the_corpus_is_misjudged(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = build_cascade(spark, keys)
    assert keys.where(in_cascade(spark, levels, F.col("key")) != F.col("listed")).count() == 0
    assert keys.where(in_cascade(spark, build_cascade(spark, keys.where("NOT listed")), F.col("key"))).count() == 0


def test_urls(spark):
    rules = [UrlRule("allow", "org/"), UrlRule("block", "a.org/en/1")]
    urls = ["http://WWW.A.org/en/12?x#y", "http://a.org/en/2", "http://xa.org/en/12", "http://m.junk.net", "ftp://x.net/p://q", "a.org/en/1", None, "http://a.org"]
    listed = spark.createDataFrame([("Junk.net",), ("",), (None,)], "host string")
    rows = judge_urls(spark, spark.createDataFrame(enumerate(urls), "page_id int, url string"), rules, listed).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("www.a.org", "/en/12", "a.org/en/1", "block"), ("a.org", "/en/2", "org/", "allow"), ("xa.org", "/en/12", "org/", "allow"),
        ("m.junk.net", "", None, "block"), ("x.net", "/p://q", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "", None, "allow")]


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_listed_hosts_and_all_below_them(spark, filter_bytes):
    # Made-up hosts, a third of the pages on one of them, and some far longer than a DNS name.
    listed = {f"s{k}.net" for k in range(0, 400, 3)} | {"a.b.c", "long.net"}
    hosts = [f"{'www.' * (k % 4)}s{k}.net" for k in range(400)] + ["s3.net"] * 200
    hosts += ["b.c", "x.a.b.c", "xa.b.c", "s3.net.org", ".".join("ab" * 9000) + ".long.net", "x" * 250 + "long.net", ".", "..s3.net"]
    pages = spark.createDataFrame([(k, f"http://{h}/p") for k, h in enumerate(hosts)], "page_id int, url string")
    table = spark.createDataFrame([(h,) for h in listed], "host string")
    got = {r.page_id: r.verdict for r in judge_urls(spark, pages, [], table, filter_bytes=filter_bytes).collect()}
    parents = [{h.split(".", k)[-1] for k in range(min(h.count("."), 9) + 1)} | {".".join(h.split(".")[-k:]) for k in (1, 2, 3)} for h in hosts]
    assert [got[k] for k in range(len(hosts))] == ["block" if p & listed else "allow" for p in parents]
    assert judge_urls(spark, pages.limit(0), [], table).isEmpty()
    assert judge_urls(spark, pages, [], table.limit(0)).where("verdict = 'block'").isEmpty()


def test_licenses(spark, docs):
    texts = ["Released under the MIT License. Mit\nlicense", "SPDX-License-Identifier: GPL-3.0-or-later", "CC-BY cc by", None]
    rows = scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).orderBy("doc_id").collect()
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels, rows[0].labels) == (2, 3, 5, "mit", "mit")
    assert (rows[1].base_labels, rows[1].labels, rows[1].score) == ("", "gpl-3.0", 1.0)
    assert (rows[2].n_words, rows[2].n_base, rows[2].base_labels) == (4, 2, "cc-by")
    assert (rows[3].n_words, rows[3].n_base, rows[3].first_word, rows[3].labels, rows[3].score) == (0, 0, None, "", 0.0)
    assert len(signature_rules()) > 200 and scan_licenses(docs).count() == docs.count()


def test_license_names_across_lines(spark):
    texts = ["GNU General\nPublic License version 3", "Creative  Commons Attribution 4.0", "Open\tDatabase License"]
    rows = scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections] for r in rows] == [["gpl-3.0"], ["cc-by"], ["odbl-1.0"]]


def test_license_headers_and_names_without_version(spark):
    header = "the GNU {}General Public License as published by the Free Software\nFoundation; either version {} of the License, or any later version"
    texts = {header.format("Lesser ", "2.1"): "lgpl-2.1", header.format("Lesser ", 3): "lgpl-3.0", header.format("Affero ", 3): "agpl-3.0",
             header.format("", 2): "gpl-2.0", "the Lesser General Public License": "lgpl", "GNU Affero General Public License": "agpl",
             "the Mozilla Public License": "mpl", "Mozilla Public License, v. 2.0": "mpl-2.0", "a General Public License": "gpl"}
    rows = scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections] for r in rows] == [[label] for label in texts.values()]


# Opening words of standard notices, as source files and data sets carry them.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files (the \"Software\"), to deal\n * in the Software without restriction",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted, provided that the above",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd": "Redistribution and use in source and binary forms, with or without\n// modification, are permitted provided that the following conditions are met:",
    "bsd-3-clause": "Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance with the License.",
    "gpl-3.0": "it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License",
    "lgpl-2.1": "modify it under the terms of the GNU Lesser General Public\n; License as published by the Free Software Foundation; either version 2.1",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. The authors",
    "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-sa-4.0": "See https://creativecommons.org/licenses/by-sa/4.0/ for what you may do",
    "cc0-1.0": "the author has waived all copyright and related or neighboring rights to this work",
}
OTHER_TEXTS = [
    "Permission to enter was granted free of charge to any person with a copy of the ticket", "The software is provided by the school as is",
    "Public transport: general rules, version 3", "He must retain the notice; redistribution of wealth was permitted", "an apache 2 miles away; MIT opened in 1861",
]


def test_notices_without_a_name_and_texts_about_other_things(spark):
    texts = [*NOTICES.values(), *OTHER_TEXTS]
    # Long texts of one word or blank, on which no pattern may take long.
    texts += ["permission granted charge associated " + " " * 200_000, "neither endorse " + "Neither the name of " * 5_000]
    rows = scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [sorted({d.label for d in r.detections}) for r in rows] == [*([label] for label in NOTICES), *[[]] * 7]


def test_rules_are_hundreds_and_their_keywords_hold():
    patterns = {pattern for _, _, pattern in [*LICENSES, *WORDINGS]}
    assert len(patterns) == len(LICENSES) + len(WORDINGS) >= 200
    for _, keyword, wording in WORDINGS:  # or texts that match would never be looked at
        assert all(word in wording.replace("\\", "").lower() for word in keyword.split()), wording


def test_toxicity_on_made_up_insults(spark, docs, no_docs):
    filler = "the weather over there was fine again and nobody saw the boat leave"
    rows = [(i, f"{filler} {'you wretched nincompoop' if i % 3 == 0 else 'my friend'} {i}", int(i % 3 == 0)) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.where("doc_id < 90").select("doc_id", "toxic"))
    assert score_toxicity(table, model).where("(score >= 0.5) != (toxic = 1)").count() == 0
    assert score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
    untrained = train_toxicity(no_docs, table.select("doc_id", "toxic"))
    assert score_toxicity(docs, untrained).where("score < 0.5").count() == docs.count()


def test_fitting_holds_few_ngrams_at_a_time():
    # Made-up texts of random letters: 4 MB, hardly an n-gram of which tells anything.
    letters = np.random.default_rng(3).integers(97, 123, (400, 10_000), np.uint8)
    toxic = np.arange(len(letters)) % 4 == 0
    texts = pa.array([row.tobytes().decode() + " you nincompoop" * int(t) for row, t in zip(letters, toxic, strict=True)])
    tracemalloc.start()
    try:
        model = fit(texts, toxic, steps=5)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
    assert np.count_nonzero(model.weights) >= 10


def test_fingerprints_recover_what_differs(spark, docs):
    text = ". ".join(f"sentence number {i} of this text" for i in range(200))
    rows = [(text, text), (text, text.replace("number 7 ", "number 8 ")), (text, "nothing of it"), (None, ""), ("", "x")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, text string, other string")
    got = compare_versions(table, ["other"]).orderBy("id").collect()
    assert got[0].near_other == got[3].near_other == 1 and got[2].near_other == got[4].near_other == 0 and 0.9 < got[1].near_other < 1
    assert got[0].fingerprint == got[0].fingerprint_other == got[1].fingerprint != got[1].fingerprint_other
    assert compare_versions(docs.withColumn("other", F.col("text")), ["other"]).where("near_other < 1").count() == 0
