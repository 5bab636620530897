import random
from collections import Counter

import numpy as np
import pytest

from kegline.llm import repeats


def expected(texts, length):
    """(bytes removed, bytes kept) of every text, from a count of every string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for j in range(i, i + length)}
        out.append((len(gone), bytes(b for i, b in enumerate(d) if i not in gone)))
    return out


def test_buckets_order_suffixes():
    r = random.Random(4)
    data = bytes(r.choices(b"ab", k=600)) + b"a" * 100 + bytes(r.choices(b"abc", k=300))
    for length in (1, 5, 8, 9, 40):
        bucket = repeats.sort_buckets(np.frombuffer(data, np.uint8), length)
        whole = range(len(data) - length + 1)
        assert [data[i:i + length] for i in sorted(whole, key=lambda i: bucket[i])] == sorted(data[i:i + length] for i in whole)
        assert len({bucket[i] for i in whole}) == len({data[i:i + length] for i in whole})
        assert len({*bucket[len(whole):]} - {*bucket[:len(whole)]}) == len(data) - len(whole)


@pytest.mark.parametrize("crowd", [2000, 2])
def test_removes_what_a_full_count_finds(table, prose, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    shared, edge = prose(1, 20), prose(2, 9)
    texts = [None, "", "short", prose(3, 60), prose(3, 60), "é" * 150, "ab" * 200, shared + prose(4, 30), prose(5, 7) + shared,
             prose(6, 9) + edge + shared[:70], *(prose(10 + i, 4) + shared + prose(30 + i, 4) for i in range(6)),
             prose(7, 500) + shared + edge + prose(8, 500)]
    got = repeats.remove_repeats(table(texts), length=60, piece=20).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in got} == dict(enumerate(expected(texts, 60)))
    assert len(got) == len(texts)


def test_repeated_rows_and_ids_and_an_empty_table(table, prose):
    docs = table([prose(1, 40), prose(1, 40), prose(2, 40), prose(3, 40)], [7, 7, 7, None])
    assert sorted(r.n_removed > 0 for r in repeats.remove_repeats(docs, 60, 20).collect()) == [False, False, True, True]
    assert repeats.remove_repeats(docs.limit(0), 60, 20).count() == 0
