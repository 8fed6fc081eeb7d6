"""The filter audit against a plain walk through every order; all texts are made up for the test."""

import re
from itertools import permutations

import pytest

from parcelframe.llm.filter_audit import audit_filters, quality_flags

LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def tables(spark):
    texts = [LONG, LONG, "", None, "Short TEXT", "a " * 70, LONG + " #", LONG.upper(), "x\x0bx\x1cx x y", LONG, "Ab" * 40,
             "\n lead", "ñ Ñ $", LONG + " a" * 300_000]
    rows = [(i, t, "hot" if i % 3 else None, i) for i, t in enumerate(texts)]
    rows += [(4, "Short TEXT", "hot", 0), (None, LONG, "", 0), (None, "only here", "other", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, good int")
    labels = spark.createDataFrame(
        [(0, 1, 0), (1, 1, 1), (2, None, 1), (4, 0, 1), (4, 1, 0), (5, 0, None), (99, 1, 1), (None, 1, 1)],
        "doc_id bigint, quality int, toxic int")
    return documents, labels


def expected_counts(documents, labels):
    rows = [(r.doc_id, r.text or "", r.source or "") for r in documents.collect()]
    marks = [(r.doc_id, r.quality, r.toxic) for r in labels.collect() if r.doc_id is not None]
    docs = []
    for doc_id, text, part in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(t == text and i is not None and i < doc_id for i, t, _ in rows)}
        docs.append((part, fails, any(i == doc_id and q == 1 for i, q, _ in marks), any(i == doc_id and t == 1 for i, _, t in marks)))
    out = {}
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                lost, left = [d for d in left if d[1][name]], [d for d in left if not d[1][name]]
                shapley[name] += len(lost)
                out[part, "".join(order), step] = [
                    len(left), len(lost), sum(d[1][name] for d in own) - len(lost),
                    sum(d[1][name] and sum(d[1].values()) == 1 for d in own), sum(d[2] for d in lost), sum(d[3] for d in lost)]
        for key, counts in out.items():
            if key[0] == part:
                counts.append(shapley[key[1][key[2] - 1]])
    return out


def test_every_order_equals_a_plain_walk(tables):
    found = audit_filters(quality_flags(*tables), list("ABCDE")).collect()
    expected = expected_counts(*tables)
    assert len(found) == len(expected) == 3 * 120 * 5
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in found} == expected


def test_empty_table_and_wrong_names(tables):
    documents, labels = tables
    assert audit_filters(quality_flags(documents.limit(0), labels.limit(0)), list("ABCDE")).count() == 0
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(documents, ["short", "long"])
