"""The corpus queries over a small data folder, each against a plain computation of the same columns."""

import hashlib
import random
import re
import zlib

import pytest
import xxhash

from kegline.llm import queries

# All credentials, numbers and addresses here are made up for the test.
PARTS = ['Api_Key = "abcdefghijkl"', "AKIAABCDEFGHIJKLMN", "0123456789abcdef01", "token:short", "jo@mail.example", "a@b", "10.0.0.1", "1.2.3.999",
         "4539578763621486", "4539 5787 6362 1487", "+1 (555) 010-7788", "+12", "é", "\n", "\x00", "ONE two THREE four five", "x" * 30]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(11)
    words = ["".join(r.choices("abcdefg", k=5)) for _ in range(40)]
    items = [" ".join(r.choices(words, k=n)) for n in (30, 12, 10, 4, 1)] + [None, "", "!?"]
    texts = [" ".join(r.choices(PARTS + words + [i for i in items[:4]], k=r.randint(1, 25))) for _ in range(150)]
    texts += [None, "", " ", texts[0], texts[0] + " x", "w " * 50_000, items[0].upper()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path, texts, items


def digest(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_secret_report(spark, folder):
    path, texts, _ = folder
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in queries.secret_report(spark, path).collect():
        text = texts[row.doc_id] or ""
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert row.base_sha256 == digest(f"{k}:{s}:{e}" for s, _, k, e in sorted(found)), text
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(f[1] == i for f in found) for i in range(3))


def test_personal_data_report(spark, folder):
    path, texts, _ = folder

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    for row in queries.personal_data_report(spark, path).collect():
        found = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, texts[row.doc_id] or "") if ok(m)]
        assert row.base_sha256 == digest(f"{k}:{s}:{e}" for k, s, e in found), texts[row.doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(f[0] == k for f in found) for k in kinds)


def test_benchmark_passages(spark, folder):
    path, texts, items = folder

    def words(text):
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    for row in queries.benchmark_passages(spark, path).collect():
        doc, hit, held = words(texts[row.doc_id]), set(), set()
        for i, item in enumerate(map(words, items)):
            n = min(len(item), 10)
            windows = {tuple(item[a:a + n]) for a in range(len(item) - n + 1)} if n else set()
            at = [a for a in range(len(doc) - n + 1) if n and tuple(doc[a:a + n]) in windows]
            hit.update(a + j for a in at for j in range(n))
            held |= {f"i{i}"} if at else set()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(doc), len(hit), len(held), digest(sorted(held)), bool(hit))


def test_near_duplicate_groups(spark, folder):
    path, texts, _ = folder
    codes = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        shingles = [" ".join(words[a:a + 3]) for a in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in codes}
    for _ in codes:
        new = {i: min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, path).collect()}
    assert got == {i: (f"{codes[i]:016x}", group[i]) for i in codes}


def test_repeated_text_removal(spark, folder):
    path, texts, _ = folder
    got = {r.doc_id: r for r in queries.repeated_text_removal(spark, path).collect()}
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    assert all(got[i].n_bytes == len(d) for i, d in data.items()) and got[155].n_removed == len(data[155])
    whole = next(i for i, d in data.items() if not got[i].n_removed)
    assert got[whole].kept_sha256 == hashlib.sha256(data[whole]).hexdigest() and got[whole].n_spans == 0


def test_quality_scores_and_shards(spark, folder):
    path, texts, _ = folder
    rows = queries.quality_scores(spark, path).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert queries.document_shards(spark, path).count() == len(texts)
