import random

import numpy as np
import pytest

from kegline.llm import simhash


def groups(codes, distance):
    """The smallest index that links lead to, comparing every pair."""
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance and label[i] != label[j]:
                keep, gone = sorted((label[i], label[j]))
                label = [keep if x == gone else x for x in label]
    return label


def some_codes(seed, centres, n):
    r = random.Random(seed)
    middle = [r.getrandbits(64) for _ in range(centres)]
    return sorted({r.choice(middle) ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for _ in range(n)})


@pytest.mark.parametrize("centres, n", [(1, 400), (40, 400), (400, 400), (1, 1), (3, 30)])
def test_index_finds_all_groups(centres, n):
    codes = np.array(some_codes(centres, centres, n), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert simhash.link_groups(codes, 3).tolist() == groups(codes.tolist(), 3)


def test_masks_leave_no_near_pair_apart():
    masks, r = simhash.upper_masks(3), random.Random(1)
    for _ in range(2000):
        differing = sum(1 << b for b in r.sample(range(64), 3))
        assert any(not m & differing for m in masks)


@pytest.mark.parametrize("block", [4096, 20])
def test_links_connect_all_near_codes(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    codes = some_codes(2, 8, 300)
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    links = simhash.near_links(spark.createDataFrame(signed, "id long, code long"), 3).collect()
    label = list(range(len(codes)))
    for a, b in links:
        assert a != b
        keep, gone = sorted((label[a], label[b]))
        label = [keep if x == gone else x for x in label]
    assert label == groups(codes, 3)


def test_fingerprint_counts_every_shingle():
    import xxhash

    words = "A b\tc  d\x0bÉ e".replace("É", "É").split()
    shingles = [" ".join(words[i:i + 3]).replace("A", "a").encode() for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("A b\tc  d\x0bÉ e".encode()) == want
    assert simhash.fingerprint(b" \n ") == 0
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_groups_of_documents(table, prose):
    text = prose(1, 400)
    docs = table([text, text, text + " end", prose(2, 50), None, "", " ", prose(3, 30), prose(3, 30)], [9, 4, 6, 1, 8, 5, None, 3, 3])
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(9, 4), (4, 4), (6, 4), (1, 1), (8, 5), (5, 5), (None, 5), (3, 3), (3, 3)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
