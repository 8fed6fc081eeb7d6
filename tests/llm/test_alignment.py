"""The alignment of two tokenizers against brute force; all texts are made up for the test."""

import hashlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelframe.llm.alignment import (
    BYTE_VOCABULARY, PIECE_VOCABULARY, _aligned_blocks, align, align_documents, two_tokenizers, weigh_links,
)
from parcelframe.llm.tokens import vocabulary_path

TEXTS = [
    "The quick brown fox, it's 12345 times over.", "", None, " ", "  two  blanks \n\n and\t\ttabs \n x ", " leads", "trails ",
    "naïve Straße 東京は夜 🙂🙂 é", "<|endoftext|> <s> <0x0A> </s>", "a▁b", "a\x00b\x1c c", "The quick brown fox",
    "internationalisation " * 400, "日本語のテキスト" * 300, "no-break space 　wide", "x\n y\n  z \t w", "﻿mark",
]


@cache
def whole_tokenizers():
    a = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


def plain_ids(text):
    a, b = whole_tokenizers()
    return a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)


@pytest.fixture(scope="module")
def tokenizers():
    return two_tokenizers(vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab T.,'1\n\t  é東\x1c-s"), max_size=30) | st.text(max_size=20))
def test_ids_equal_those_of_the_vocabularies_own_tokenizers(text):
    tokenizers = two_tokenizers(vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY))
    a, b = tokenizers.encode(text)
    expected = plain_ids(text)
    if "▁" in text or not text:
        assert len(a) == len(b) == 0
    else:
        assert (a.tolist(), b.tolist()) == expected


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 60).flatmap(lambda n: st.tuples(
    st.just(n), st.sets(st.integers(1, n)), st.sets(st.integers(1, n)))))
def test_alignment_equals_a_plain_walk(case):
    n, a, b = case
    a_ends, b_ends = sorted(a | {n}), sorted(b | {n})
    overlaps = [(i, j) for i, e in enumerate(a_ends) for j, f in enumerate(b_ends)
                if max(([0, *a_ends])[i], ([0, *b_ends])[j]) < min(e, f)]
    found = align(np.array(a_ends), np.array(b_ends))
    (a_regular, a_last), (b_regular, b_last) = found.sides()
    pairs = list(zip(np.flatnonzero(a_regular), np.flatnonzero(b_regular), strict=True))
    assert sorted(pairs + list(zip(found.a_links, found.b_links, strict=True))) == overlaps
    shared = sorted(set(a_ends) & set(b_ends))
    assert np.array(a_ends)[a_last].tolist() == np.array(b_ends)[b_last].tolist() == shared


def test_very_long_runs_are_encoded(tokenizers):
    for text in (" " * 2_000_000 + "x", "é" * 300_000):
        a, b = tokenizers.encode(text)
        assert tokenizers.a_sizes[a].sum() == tokenizers.b_sizes[b].sum() == len(text.encode()) + 1
        assert align(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])).sizes == (len(a), len(b))


def test_weights_equal_brute_force(spark, tokenizers):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "y"), (None, TEXTS[11], "z")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, block string").repartition(3)
    details = []
    for doc_id, text, _ in rows:
        a, b = plain_ids(text) if text and "▁" not in text else ([], [])
        a_ends = np.cumsum([len(tokenizers.a_tokens[i]) for i in a]).tolist()
        b_ends = np.cumsum([len(tokenizers.b_tokens[i]) for i in b]).tolist()
        groups, links = [], []
        i = j = 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            x, y = a_ends.index(cut) + 1, b_ends.index(cut) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links += [(a[p], b[q]) for p in range(i, x) for q in range(j, y)
                      if max(([0, *a_ends])[p], ([0, *b_ends])[q]) < min(a_ends[p], b_ends[q])]
            i, j = x, y
        details.append((doc_id, a, b, groups, links))
    counts = Counter(pair for d in details for pair in set(d[4]))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = Counter((
        doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
        sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, a, b, groups, links in details)
    assert Counter(map(tuple, weigh_links(documents).collect())) == expected
    assert weigh_links(documents.limit(0)).count() == 0
    for row in align_documents(documents).collect():
        assert (sum(g.a for g in row.groups), sum(g.b for g in row.groups)) == (len(row.a_ids), len(row.b_ids))


def test_rows_of_blocks_stay_small(spark):
    documents = spark.createDataFrame([(i, "The quick brown fox, it's 12345 times over. " * 20) for i in range(50)],
                                      "id bigint, text string").coalesce(1)
    rows = _aligned_blocks(documents, vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY)).select(
        "held", F.octet_length("places").alias("places"), F.octet_length("times").alias("times")).collect()
    for row in rows:
        assert row["places"] + row["times"] < 4 * sum(row["held"])
