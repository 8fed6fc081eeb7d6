"""Removal of repeated passages against brute force; all texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelframe.llm import repeats


def some_bytes(seed: int, n: int, letters: str = "abcdefgh é") -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(letters) for _ in range(n))


def expected_rows(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in texts:
        for p in range(len(data) - 49):
            w = data[p:p + 50]
            first[w] = min(first.get(w, (True, 0)), (i is None, i or 0))
    out = []
    for i, data in texts:
        gone = np.zeros(len(data) + 1, dtype=bool)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < (i is None, i or 0):
                gone[p:p + 50] = True
        spans = int(np.sum(gone[:-1] & ~np.concatenate([[False], gone[:-1]])[:len(data)]))
        out.append((i, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])))
    return Counter(out)


@pytest.fixture
def rows():
    notice, base = some_bytes(1, 60), some_bytes(2, 3_000)
    texts = [base, base, base[:1_000] + "X" + base[1_000:], notice, "", None, "short", some_bytes(3, 49), some_bytes(3, 50),
             some_bytes(3, 50), "a" * 4_000, "a" * 51, "ab" * 900, some_bytes(4, 80) + notice + some_bytes(5, 80),
             base[500:700] + base[500:700], some_bytes(6, 5_000, "ab"), notice[5:55], notice[5:54] + "Y", base[1_500:]]
    texts += [some_bytes(100 + k, 30) + notice + some_bytes(200 + k, 30) for k in range(30)]
    found = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    return found + [found[0], (None, base[:90]), (None, base[:90] + "tail"), (None, some_bytes(9, 100)), (None, some_bytes(9, 100))]


@pytest.mark.parametrize("common", [repeats.COMMON_ANCHOR, 5])
def test_kept_bytes_equal_brute_force(spark, rows, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", common)
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, block int").repartition(5)
    found = repeats.remove_repeats(documents).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), bytes(r.kept)) for r in found) == expected_rows(rows)
    assert all(sum(s.end - s.begin for s in r.removed) == r.n_bytes - len(r.kept) for r in found)
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_merged_transforms_equal_a_sort():
    texts = [np.frombuffer(some_bytes(k, 200 + k, "ab").encode() + b"\xff", np.uint8) for k in range(3)]
    orders = [repeats.suffix_order(t) for t in texts]
    source, group = repeats.merge_transforms([repeats.pair_transform(t, o) for t, o in zip(texts, orders, strict=True)], 3)
    heads = [[bytes(np.roll(t, -i)[:6]) for i in o] for t, o in zip(texts, orders, strict=True)]
    merged = [heads[s].pop(0) for s in source]
    assert merged == sorted(merged)
    assert [len(set(merged[:i + 1])) - 1 for i in range(len(merged))] == group.tolist()


def test_transforms_of_more_bytes_merge_as_pairs_do():
    """Also where they are of more kinds than 16 bits can number."""
    texts = [np.frombuffer(some_bytes(k, 40_000, "abcdefgh").encode() + b"\xff", np.uint8) for k in range(2)]
    orders = [repeats.suffix_order(t) for t in texts]
    pairs, fives, eights = (
        [repeats.pair_transform(t, o, size) for t, o in zip(texts, orders, strict=True)] for size in (2, 5, 8))
    assert len(np.unique(np.concatenate(eights))) > 1 << 16
    for transforms, rounds, same in ((fives, 2, 5), (eights, 1, 4)):
        for found, expected in zip(repeats.merge_transforms(transforms, rounds), repeats.merge_transforms(pairs, same), strict=True):
            assert found.tolist() == expected.tolist()


def test_steps_before_the_last_are_written(spark):
    """So that their shuffle files are gone when the result is read."""
    documents = spark.createDataFrame([(1, some_bytes(1, 90)), (2, some_bytes(1, 90))], "doc_id bigint, text string")
    plan = repeats.remove_repeats(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan


def test_windows_of_common_anchors_are_passed_on_in_parts():
    """Each window is an object for a while, so a block's windows are never all held at once."""
    data = some_bytes(1, 150_000, "abcdefgh").encode()
    block = pa.RecordBatch.from_pylist([{"block": 7, "ids": [1], "data": pa.compress(data, "zstd", asbytes=True)}])
    block = block.append_column("rows", pa.array([[0, len(data)]], pa.list_(pa.int64())))
    anchors = pa.concat_arrays([b.column("anchor") for b in repeats._anchors([block])])
    for name, held in (("repeated", []), ("common", anchors.to_pylist())):
        block = block.append_column(name, pa.array([held], pa.list_(pa.int64())))
    parts = list(repeats._repeated_passages([block]))
    assert max(p.num_rows for p in parts) <= 50_000
    assert Counter(x for p in parts for x in p.column("content").to_pylist()) == Counter(
        data[i:i + 50] for i in range(len(data) - 49))
