import re

from kegline.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts, items, size):
    windows: dict[tuple, set] = {}
    def words(t):
        return WORD.findall((t or "").translate(LOWER))

    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - size + 1)):
            if w:
                windows.setdefault(tuple(w[k:k + size]), set()).update([] if i is None else [str(i)])
    out = []
    for t in texts:
        w, hit, ids = words(t), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= of
        out.append((len(w), len(hit), sorted(ids)))
    return out


def test_same_hits_as_a_search_at_every_place(spark, table, prose):
    items = [(10, prose(1, 8)), (9, prose(1, 8) + " more"), (3, "One, TWO"), (4, "É x"), (5, None), (6, " ... "), (None, prose(2, 6)),
             (7, "a a a a a"), (7, "a a a a a"), (11, "solo")]
    texts = [None, "", "...", prose(1, 8).upper(), prose(5, 300) + "; " + prose(1, 8).replace(" ", "--"), "one two one two",
             "é x", "É X", "x one", prose(2, 6), "a " * 400, "a a a a", prose(1, 8)[:-1], "Solo solo-SOLO", "ΣΟΛΟΣ solo İ"]
    got = find_benchmark_passages(table(texts), spark.createDataFrame(items, "item_id long, text string"), size=5).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == dict(enumerate(expected(texts, items, 5)))


def test_empty_tables_and_repeated_rows(spark, table):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    docs = table(["x a b c", "x a b c", "y"], [2, 2, None])
    assert sorted(map(str, find_benchmark_passages(docs, items).select("doc_id", "n_hit").collect())) == [
        "Row(doc_id=2, n_hit=3)", "Row(doc_id=2, n_hit=3)", "Row(doc_id=None, n_hit=0)"]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_benchmark_passages(docs, items.limit(0)).collect()] == [0, 0, 0]
