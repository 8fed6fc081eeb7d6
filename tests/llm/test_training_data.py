"""Training-data operators against brute force, exact round trips and odd rows.

All texts, pages and vectors here are made up for the tests.
"""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelframe.llm import (
    automaton, decontamination, language, licenses, neighbours, ngram_join, packing, pages, sharding, token_trees,
)
from parcelframe.llm.tokens import WORD_VOCABULARY, vocabulary_path
from parcelframe.llm.words import WHITE_SPACE, word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau".split()


def some_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def edited(text: str, *places: int) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a null, empty and very long texts, repeated rows and ids, extra columns."""
    base = some_text(1, 200)
    texts = [base, base.upper(), edited(base, 100), edited(base, 20, 150), some_text(2, 90), "", None, " \n ", "one",
             "ONE", "two words", some_text(3, 30_000), base + "\x00\x1c ñandú Straße", some_text(4, 4)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, base, "x", 1), (4, "another text", "y", 2), (None, base, "z", 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, node string, n int")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def words_of(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_word_hashes_find_the_words_of_each_row():
    texts = ["Ab  ab", None, "", "x", "ab", "x y\n", " A", "b"]
    hashes, rows = word_hashes(pa.array(texts), WHITE_SPACE)
    expected = [w for t in texts for w in words_of(t)]
    assert np.diff(rows).tolist() == [len(words_of(t)) for t in texts]
    assert len(set(zip(hashes.tolist(), expected, strict=True))) == len(set(expected)) == len(set(hashes.tolist()))


def test_similar_documents_equal_brute_force(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
           for g in group}
    expected = Counter((rows[i][0], len(sets[i]), ids[group[i]]) for i in range(len(rows)))
    found = ngram_join.similar_documents(documents, words=4, percent=85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected


def test_a_shared_passage_makes_each_pair_once(spark):
    # Nodes 1 and 2 share three n-grams in a row; node 3 shares the last two of them, behind one of its own.
    places = {1: [11, 12, 13], 2: [11, 12, 13], 3: [10, 12, 13], 4: [10]}
    postings = spark.createDataFrame(
        [(gram, group, at, 1) for group, grams in places.items() for at, gram in enumerate(grams)],
        "gram bigint, grp bigint, at int, first bigint")
    nodes = spark.createDataFrame(
        [(group, group, 100, [0] * ngram_join.BITMAP_WORDS) for group in places],
        "grp bigint, node bigint, n bigint, bits array<bigint>")
    members = spark.createDataFrame([], "node bigint, component bigint")
    pairs = ngram_join._open_pairs(ngram_join._open_postings(postings, nodes, members, 85), 85)
    assert sorted((r["a"], r["b"]) for r in pairs.collect()) == [(1, 2), (1, 3), (2, 3), (3, 4)]


def test_packing_keeps_every_token(documents):
    capacity = 64
    encode = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY)).encode
    expected = Counter()
    for row in documents.collect():
        ids = encode(row.text or "", add_special_tokens=False).ids + [0]
        for at in range(0, len(ids), capacity):
            expected[row.doc_id, at, tuple(ids[at:at + capacity])] += 1
    found = packing.pack_documents(documents, capacity, keep_ids=True).collect()
    assert Counter((r.doc_id, r.start, tuple(r.ids)) for r in found) == expected
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found)
    ends = Counter()
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= math.ceil(sum(ends.values()) / capacity) + 1


def test_open_sequences_close_the_fullest():
    bins = packing.OpenSequences(10, limit=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    # Sequence 1 was the fullest and closed, so 3 places are only left in sequence 0.
    assert bins.place(3) == (0, 6)


def test_shards_are_balanced_and_gapless(documents):
    found = sharding.shard_by_bytes(documents, 3).collect()
    rows = documents.collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in rows)
    sizes, slots = Counter(), {}
    for row in found:
        sizes[row.shard] += row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean, largest = sum(sizes.values()) / 3, max(r["size"] for r in found)
    assert all(abs(sizes[k] - mean) <= largest for k in range(3))


def test_license_phrases_equal_brute_force(spark):
    texts = ["This is CC-BY, cc by CC BY", "cc, x by", "All rights\nreserved. GNU General Public License v3", "", None,
             "Released under the MIT License.", "Licensed under the great Apache License, Version 2.0", "by cc"]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id int, text string, votes int")
    found = licenses.find_licenses(documents).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        places = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    labels = {r.doc_id: r.labels for r in found}
    assert (labels[5], labels[6], labels[7]) == ("mit", "apache-2.0", "")


def test_license_notices_need_their_words_in_place(spark):
    texts = ["He looked under the table, under the bed, under the chair.",
             "Released under the table. " * 40 + "The license of the MIT is under the bed.",
             "under the table, under the bed, released under the MIT license",
             "Permission to use, copy, modify, and/or distribute this software for any purpose is granted with or without fee"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(documents).collect()} == {0: "", 1: "", 2: "mit", 3: "isc"}


def test_benchmark_items_are_found_with_other_values(spark):
    item = "Anna has 12 apples and gives 5 apples to Paul. How many apples does Anna keep after that?"
    benchmark = spark.createDataFrame([(1, item), (2, "Too short"), (3, None), (1, item)], "item_id int, text string")
    changed = item.replace("Anna", "Maria").replace("12", "30").replace("5", "7")
    mixed = changed.replace("Maria keep", "Greta keep")
    texts = [f"Some words before. {item} And some behind.", changed, mixed, "Nothing of this kind stands here at all.", None, ""]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id int, text string, start int")
    found = {r.doc_id: r for r in decontamination.find_benchmark_items(documents, benchmark).collect()}
    assert sorted(found) == [0, 1]
    assert found[0].changed == 0 and found[1].changed > 0 and found[1].item_id == 1


def test_benchmark_items_with_changed_words_are_found_anywhere(spark):
    item = "each morning the old baker carries warm bread from his oven to a small shop near the river and rests"
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    texts = ["well " * pad + edited(item, 6, 13) for pad in range(8)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.find_benchmark_items(documents, benchmark).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(pad, pad) for pad in range(8)]


def test_benchmark_items_are_found_with_longer_values_and_merged_names(spark):
    trip = "Anna takes 12 apples to New York and gives 5 apples to her friends. How many apples does Anna keep after that?"
    shop = "The old baker sells 12 loaves each day. The young baker sells 7 loaves. How many loaves do both sell?"
    benchmark = spark.createDataFrame([(1, trip), (2, shop)], "item_id int, text string")
    texts = [trip.replace("New York", "Rio de Janeiro"), trip.replace("gives 5", "gladly gives 5"), f"Answer {shop}",
             trip.replace("Anna", "Maria Clara"), trip.replace("Anna keep", "Greta keep")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.find_benchmark_items(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 2), (3, 1)]
    assert {r.doc_id: r.changed for r in found}[2] == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(0)
    kinds = {"aa": "ka ti mo ru ne".split(), "bb": "sch pf ung heit zu".split()}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(30)), k)
            for i, k in enumerate(["aa", "bb"] * 30)]
    documents = spark.createDataFrame([*rows, (90, None, "aa"), (91, "", None), (92, "12 !", "bb")],
                                      "doc_id int, text string, lang string")
    model = language.fit_languages(documents.where("doc_id % 3 <> 0"))
    found = {r.doc_id: r for r in language.identify_languages(documents, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows)
    assert [found[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3


def test_segmentations_are_summed():
    pieces = language.Pieces(vocabulary_path(language.PIECE_VOCABULARY))
    chances = np.random.default_rng(0).random((pieces.size, 2))
    letters, lengths, _, _ = language.distinct_words(pa.array(["the and a"]))
    logs = language.word_log_probabilities(letters, lengths, pieces, chances)[0]

    def total(word: bytes) -> np.ndarray:
        if not word:
            return np.ones(2)
        out = np.zeros(2)
        for end in range(1, len(word) + 1):
            cell = np.zeros((1, language.LONGEST_WORD), np.uint8)
            cell[0, :end] = list(word[:end])
            number = language.piece_grid(cell, np.array([end]), pieces)[0, end][0]
            if number < pieces.size:
                out += chances[number] * total(word[end:])
        return out

    for row, size, log in zip(letters, lengths, logs, strict=True):
        assert np.allclose(log, np.log(total(bytes(row[:size]))))


def test_edited_counts_equal_full_counts(documents):
    from pyspark.sql import functions as F

    edits = [(3, 5, ""), (0, 0, "New start"), (10, 30, " x "), (60_000, 4, "."), (5, 1, "")]
    column = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("removed"), F.lit(c).alias("inserted"))
                       for a, b, c in edits]).cast(token_trees.EDITS)
    trees = token_trees.edit_trees(token_trees.build_trees(documents.withColumn("edits", column)))
    encode = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY)).encode
    before = sorted(documents.select("text").toPandas()["text"].fillna(""))
    after = []
    for text in before:
        for start, removed, inserted in edits:
            text = text[:start] + inserted + text[start + removed:]
        after.append(text)
    rows = trees.select("text", "tree_tokens").collect()
    assert sorted(r.text for r in rows) == sorted(after)
    assert all(r.tree_tokens[1] == len(encode(r.text, add_special_tokens=False).ids) for r in rows)


def test_articles_without_what_surrounds_them(spark):
    menu = "<nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>"
    marked = (f"<html><body>{menu}<div class='ad big'>Buy</div><article><h1>A &amp; B</h1><p>One\n <b>two</b><br>three"
              "<p>Four<div class=comments><p>Nice!</div></article><footer>Us</footer></body></html>")
    plain = f"<body>{menu}<div id=text><p>A long first paragraph of text.</p><p>Second.</p></div><div><p>By us</p></div></body>"
    rows = [(1, "http://a.example/1", marked), (2, "http://a.example/2", None), (3, "http://b.example/1", plain),
            (4, None, ""), (5, "http://b.example/2", "<p>loose"), (1, "http://a.example/1", marked)]
    found = pages.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found)
    assert texts == {1: "A & B\nOne two three\nFour", 2: "", 3: "A long first paragraph of text.\nSecond.", 4: "", 5: "loose"}


def test_text_that_a_host_repeats_is_no_article(spark):
    offer = "<p>Subscribe now for only one euro!</p>"
    rows = [(i, "http://a.org/x", f"<div class='post with-sidebar'><p class=it's>{some_text(i, 20)}</p>{offer}<p>{some_text(i + 50, 9)}</p></div>")
            for i in range(6)] + [(6 + i, "http://copies.org/", f"<article><p>{some_text(9, 20)}</p></article>") for i in range(4)]
    found = pages.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        **{i: f"{some_text(i, 20)}\n{some_text(i + 50, 9)}" for i in range(6)}, **{6 + i: some_text(9, 20) for i in range(4)}}


def test_wrappers_fold_and_align():
    one = pages.fold([("a", 1, ""), ("p", 2, ""), ("p", 3, ""), ("f", 1, "")])
    assert one == [("a", 1, ""), ("p", 5, "+"), ("f", 1, "")]
    assert [s[::2] for s in pages.align(one, [("a", 1, ""), ("x", 1, ""), ("p", 1, ""), ("f", 1, "")])] == [
        ("a", ""), ("x", "?"), ("p", "+"), ("f", "")]


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(600, 24)) * rng.uniform(0.5, 1.5, (600, 1))
    data[100:140] = data[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (None, rows[0][1]), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    pairs, hits = {(r.query_id, r.vec_id): r.score for r in found}, 0
    for query in range(0, 600, 20):
        products = data @ data[query]
        order = [i for i in np.lexsort((np.arange(600), -np.round(products, 9))) if i != query][:10]
        hits += sum((query, int(i)) in pairs for i in order)
    assert hits >= 0.9 * 300
    assert all(math.isclose(s, data[q] @ data[v], rel_tol=1e-12, abs_tol=1e-12) for (q, v), s in pairs.items())


def nearest(spark, data, asked, count):
    """The neighbours found for each query number, and those that brute force finds."""
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    found = {q: set() for q in asked}
    for row in neighbours.nearest_vectors(vectors, vectors.where(vectors.vec_id.isin(asked)), count).collect():
        found[row.query_id].add(row.vec_id)
    expected = {}
    for q in asked:
        others = [i for i, v in enumerate(data) if i != q and len(v) == len(data[q])]
        expected[q] = set(sorted(others, key=lambda i: -float(np.dot(data[i], data[q])))[:count])
    return found, expected


def test_one_long_vector_does_not_hide_the_others(spark):
    data = np.random.default_rng(6).normal(size=(1500, 24))
    data[7] *= 1_000
    found, expected = nearest(spark, data, list(range(0, 1500, 25)), 10)
    assert sum(len(found[q] & expected[q]) for q in found) >= 0.9 * 600
    assert min(len(found[q] & expected[q]) for q in found) >= 5


def test_few_vectors_are_all_neighbours(spark):
    data = np.random.default_rng(7).normal(size=(15, 24))
    data[1] = -data[0]
    found, expected = nearest(spark, data, list(range(15)), 20)
    assert found == expected and all(len(f) == 14 for f in found.values())


def test_queries_with_another_number_of_components_do_not_matter(spark):
    data = [*np.random.default_rng(8).normal(size=(12, 8)), np.ones(9), np.ones(3), np.full(3, 2.0)]
    found, expected = nearest(spark, data, [0, 5, 12, 13], 20)
    assert found == expected and [len(found[q]) for q in (0, 5, 12, 13)] == [11, 11, 0, 1]


def test_scores_by_word_frequency_and_automaton(documents):
    training = documents.where("doc_id is null or doc_id % 2 = 0")
    found = automaton.score_documents(documents, training).collect()
    counts = Counter(w for r in training.collect() for w in [*words_of(r.text), None])
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter()
    for row in documents.collect():
        tokens = [*words_of(row.text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        expected[row.doc_id, len(tokens), sum(w in counts for w in tokens), round(base, 3)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in found)


def test_scores_do_not_depend_on_the_arcs_that_tasks_hold(spark, documents, monkeypatch):
    rare = spark.createDataFrame([(50, "жук ёж жук"), (51, "ёж и жук"), (52, "zq alpha1 ж")], "doc_id bigint, text string")
    every = documents.select("doc_id", "text").union(rare)
    training = every.where("doc_id is null or doc_id % 2 = 0")
    line, offsets = automaton.symbols(pa.array([r.text for r in training.collect()], pa.string()))
    model = automaton.Automaton(*np.unique(automaton.runs(line, offsets, automaton.ORDER), return_counts=True), automaton.ORDER)
    rows = every.collect()
    expected = model.read(*automaton.symbols(pa.array([r.text for r in rows], pa.string())))
    for arcs in (300, automaton.ARCS):
        monkeypatch.setattr(automaton, "ARCS", arcs)
        found = automaton.score_documents(every, training).collect()
        assert np.allclose(sorted(r.score for r in found), sorted(expected), rtol=1e-9)


def test_automaton_probabilities_sum_to_one():
    line, offsets = automaton.symbols(pa.array(["abab cab", "abc", "cab ab"]))
    grams, counts = np.unique(automaton.runs(line, offsets, 4), return_counts=True)
    model = automaton.Automaton(grams, counts, 4)
    # All texts that go on from the same beginning by one symbol.
    every = np.concatenate([np.r_[list(b"ab"), symbol] for symbol in range(256)]).astype(np.uint8)
    scores = model.read(every, np.arange(0, 3 * 257, 3))
    beginning = model.read(np.array(list(b"ab"), np.uint8), np.array([0, 2]))[0]
    assert math.isclose((10 ** (scores - beginning)).sum(), 1, rel_tol=1e-6)


def test_empty_tables_give_empty_results(spark, nothing):
    model = language.fit_languages(nothing.selectExpr("text", "'x' as lang"))
    vectors = spark.createDataFrame([], "vec_id int, embedding array<double>")
    results = [
        ngram_join.similar_documents(nothing), packing.pack_documents(nothing), sharding.shard_by_bytes(nothing, 4),
        licenses.find_licenses(nothing), language.identify_languages(nothing, model),
        automaton.score_documents(nothing, nothing), neighbours.nearest_vectors(vectors, vectors, 3),
        decontamination.find_benchmark_items(nothing, nothing.selectExpr("doc_id as item_id", "text")),
        pages.extract_articles(nothing.selectExpr("doc_id as page_id", "text as url", "text as html")),
        token_trees.build_trees(nothing),
    ]
    assert [r.count() for r in results] == [0] * len(results)
