import random
import re

from corpus_pipeline import drop_near_duplicates
from larchmere.llm import near_duplicates as near_copies
from larchmere.llm import passages
from larchmere.llm.decontamination import find_contamination
from larchmere.llm.linking import components, repeated_values
from larchmere.llm.near_duplicates import first_meetings, near_duplicates, plausible
from larchmere.llm.passages import chain, cut_passages, further_matches, repeated_passages, seed_pairs


def _words(n, seed):
    return [f"w{x}" for x in random.Random(seed).choices(range(3000), k=n)]


def _edited(words, share, seed):
    pick = random.Random(seed)
    return [pick.choice(words) if pick.random() < share else w for w in words]


def test_components_of_a_path_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(50, 51), (51, 50), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)} | {50: 50, 51: 50}


def test_repeated_values_are_kept_however_rows_are_dealt(spark):
    rows = [(k % 50 if k < 3000 else k, k) for k in range(4000)] + [(7, k) for k in range(5000, 15000)]
    table = spark.createDataFrame(rows, "value long, key long").repartition(5)
    again = {r for r in rows if r[0] < 50}
    assert sorted(map(tuple, repeated_values(table, "value").collect())) == sorted(again)
    spread = list(map(tuple, repeated_values(table, "value", "key").collect()))
    assert len(set(spread)) == len(spread) and again <= set(spread) <= set(rows)


def test_near_duplicates_equal_brute_force(spark, docs):
    texts = {100 + i: " ".join(_edited(_words(120, i % 4), i % 7 / 100, i)) for i in range(60)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates(spark, docs.select("doc_id", "text").union(rows)).collect()}
    texts |= {r.doc_id: r.text for r in docs.collect()}
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in texts}


def test_short_texts_that_differ_at_the_end_link_without_a_common_leader(spark):
    # Of 12 shingles, the first two texts of each three share 11, and 10 with the last.
    stems = {k: " ".join(_words(14, 2000 + k)) for k in range(60)}
    parts = [spark.createDataFrame([(3 * k + n, f"{stem} {end}") for k, stem in stems.items()], "doc_id long, text string")
             for n, end in enumerate(["a b", "a c", "d e"])]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark, parts[0].union(parts[1]).union(parts[2])).collect()}
    assert got == {i: i - (i % 3 == 1) for i in range(180)}


def test_copies_edited_too_much_to_link_are_not_all_paired(spark, monkeypatch):
    # Seven other words in each copy leave any two of them 71 % alike.
    words, rows = _words(380, 4000), []
    for k in range(12):
        own = list(words)
        for place in [*range(5 + 5 * k, 360, 60), 377]:
            own[place] = f"own{k}x{place}"
        rows.append((k, " ".join(own)))
    paired = []
    monkeypatch.setattr(near_copies, "plausible", lambda pairs, *rest: paired.append(pairs.count()) or plausible(pairs, *rest))
    got = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k for k in range(12)}
    assert len(paired) == 2 and paired[1] < 6


def test_sets_meet_once_where_the_same_sets_hold_several_shingles(spark):
    rows = [(s, k, 100, s, k) for s in (1, 2, 3) for k in (7, 8)] + [(4, k, 100, 4, k) for k in (7, 8, 9)] + [(5, k, 100, 5, 7) for k in (7, 10)]
    table = spark.createDataFrame(rows, "shingle long, set_id long, n long, position long, part long")
    assert {(r.shingle, r.set_id) for r in first_meetings(table).collect()} == {(1, 7), (1, 8), (4, 7), (4, 8), (4, 9)}


def test_contamination_equals_brute_force(spark, docs, no_docs):
    item = _words(25, 1)
    items = [(1, " ".join(item)), (2, "Fox, jumps"), (3, None), (4, ""), (5, " ".join(item)), (None, "lazy dog")]
    rows = [(50, " ".join(_words(40, 2) + item[3:18] + _words(9, 3))), (51, " ".join(item[:9])), (52, " ".join(item + item))]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(spark, table, items).collect()}
    assert got[50] == (64, 15, ["1", "5"]) and got[51] == (9, 0, []) and got[52] == (50, 50, ["1", "5"])
    assert got[4] == got[5] == (15, 4, ["2"]) and got[0] == (0, 0, [])
    assert find_contamination(spark, no_docs, items).count() == 0
    assert find_contamination(spark, table, items.limit(0)).where("n_hit > 0").count() == 0


def test_chains_skip_short_gaps_only():
    assert chain([(0, 10, 20), (25, 36, 20), (900, 950, 20)]) == [(0, 45, 10, 56), (900, 920, 950, 970)]
    assert chain([(30, 0, 20), (0, 40, 20)]) == [(0, 20, 40, 60), (30, 50, 0, 20)]


def test_shared_passages_are_found_and_cut(spark, docs, no_docs):
    shared, edited = _words(80, 5), _words(80, 5)
    edited[40] = "changed"
    rows = [(60, _words(30, 6) + shared + _words(5, 7)), (61, _words(12, 8) + edited), (62, _words(90, 9)), (63, shared[:30] + _words(9, 4))]
    rows = spark.createDataFrame([(i, ", ".join(w)) for i, w in rows], "doc_id long, text string")
    table = docs.select("doc_id", "text").where("doc_id < 7").union(rows)
    found = repeated_passages(spark, table)
    assert [tuple(r) for r in found.collect()] == [(61, 60, 12, 92, 30, 110)]
    cut = {r.doc_id: r.text for r in cut_passages(table, found).collect()}
    assert cut[61].split(", ")[:12] == _words(12, 8) and "changed" not in cut[61]
    assert all(cut[r.doc_id] == r.text for r in table.collect() if r.doc_id != 61)
    assert repeated_passages(spark, no_docs).count() == 0


def test_passages_of_lines_that_stand_in_various_earlier_documents(spark):
    lines = [_words(9, 100 + k) for k in range(6)]
    passage = sum(lines, [])
    rows = [(k, _words(20, 200 + k) + line + _words(20, 300 + k)) for k, line in enumerate(lines)]
    rows += [(10, _words(15, 20) + passage[:45] + _words(9, 21)), (11, _words(30, 22) + passage), (12, passage + _words(30, 23))]
    found = repeated_passages(spark, spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    assert (12, 11, 0, 54, 30, 84) in [tuple(r) for r in found.collect()]


def test_edited_passages_whose_every_part_stands_earlier_elsewhere(spark):
    passage = _words(70, 40)
    edited = [*passage[:35], "changed", *passage[36:]]
    rows = [(k, _words(20, 2200 + k) + passage[8 * k : 8 * k + 20] + _words(20, 2300 + k)) for k in range(8)]
    rows += [(20, _words(15, 41) + passage + _words(9, 42)), (21, _words(30, 43) + edited), (22, edited[:30] + _words(40, 44))]
    found = repeated_passages(spark, spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(21, 20, 30, 100, 15, 85)]


def test_only_seeds_of_sought_pairs_are_paired_in_earlier_documents(spark, monkeypatch):
    # Made-up seeds: document 1 says a line five times, then the one that follows it in document 5.
    line, other, between = 11, 12, 13
    earlier = [(line, 1, 10 * k) for k in range(5)] + [(between, 1, 10 * k + 7) for k in range(5)] + [(other, 1, 60)]
    later = [(line, 5, 0), (other, 5, 30)]
    seeds = spark.createDataFrame(earlier + later + [(between, k, 40 * k) for k in range(2, 5)], "seed long, key long, position long")
    paired = []
    monkeypatch.setattr(passages, "seed_pairs", lambda rows, *rest: paired.append(rows) or seed_pairs(rows, *rest))
    found = further_matches(spark, seeds, seeds.where("key = 5"), spark.createDataFrame([], "key long, start long, end long"), 50)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [(5, 1, 0, 10), (5, 1, 0, 20), (5, 1, 0, 30), (5, 1, 30, 60)]
    assert {r.seed for r in paired[1].collect()} == {line, other}


def test_neighbouring_lines_of_different_documents_are_no_passage(spark):
    lines = [_words(22, 400 + k) for k in range(3)]
    rows = [(k, _words(20, 500 + k) + line + _words(20, 600 + k)) for k, line in enumerate(lines)] + [(9, sum(lines, []))]
    assert repeated_passages(spark, spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")).count() == 0


def test_passages_with_inserted_and_deleted_words_are_found(spark):
    rows = []
    for k in range(20):
        own = _words(64, 700 + k)
        edited = own[:15] + ["added"] + own[15:30] + own[31:46] + ["added"] + own[46:]
        rows += [(k, _words(20, 800 + k) + own + _words(20, 900 + k)), (100 + k, _words(20, 1000 + k) + edited)]
    found = repeated_passages(spark, spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    assert {(r.doc_id, r.other) for r in found.collect()} == {(100 + k, k) for k in range(20)}
