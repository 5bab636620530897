"""Operators that judge each text on its own: secrets, personal data, quality."""

import base64
import json
import random
import re

import numpy as np
import pytest

from kegline.llm import personal, quality, secrets


def element(tag: int, *content: bytes) -> bytes:
    """One element of the distinguished encoding rules."""
    body = b"".join(content)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82, len(body) >> 8, len(body) & 255])
    return bytes([tag]) + size + body


# All keys, tokens and passwords here are made up for the test.
NUMBERS = random.Random(3)
KEY = element(0x30, element(2, b"\0"), *(element(2, b"\1" + NUMBERS.randbytes(40)) for _ in range(8)))
KEY_UNPADDED = element(0x30, element(2, b"\0"), element(2, b"\1" + NUMBERS.randbytes(40)), *(element(2, b"\1" + NUMBERS.randbytes(40)) for _ in range(7)))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256", "typ": "JWT"}).encode(), b'{"sub":1}', b"signature"))


def test_confirms_keys_and_tokens_by_structure():
    text = base64.b64encode(KEY).decode()
    lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
    for whole in (f"-----BEGIN-----\n{lines}\n-----END-----", f"é {text}", f"x {KEY.hex().upper()} y"):
        (start, end), = (s[1:] for s in secrets.secret_spans(whole) if s[0] == "private_key")
        assert end - start in (len(text), len(lines), 2 * len(KEY))
    assert secrets.secret_spans(base64.b64encode(KEY[:-3]).decode()) == []  # a length that doesn't fit
    assert secrets.secret_spans(f"see {TOKEN}.")[0] == ("signed_token", 4, 4 + len(TOKEN))
    assert secrets.secret_spans("eyJhbGciO" + "A" * 20 + ".abcdef.abcdef") == []


def test_confirms_encrypted_keys_by_their_method():
    def wrapped(method: str) -> str:
        name = element(6, bytes.fromhex(method))
        return base64.b64encode(element(0x30, element(0x30, name, element(0x30, element(4, b"salt"))), element(4, NUMBERS.randbytes(160)))).decode()

    key, signature = wrapped("2a864886f70d01050d"), wrapped("608648016503040201")
    assert secrets.secret_spans(f"key {key}") == [("private_key", 4, 4 + len(key))]
    assert secrets.secret_spans(signature) == []  # a hash, which has the same form


def test_finds_keys_beside_and_across_other_text():
    text = base64.b64encode(KEY).decode()
    bare = base64.b64encode(KEY_UNPADDED).decode()
    assert not bare.endswith("=")
    lines = [text[i:i + 64] for i in range(0, len(text), 64)]
    openssh = b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + (1).to_bytes(4, "big") + 2 * (
        (64).to_bytes(4, "big") + NUMBERS.randbytes(64))
    openssh = base64.b64encode(b"openssh-key-v1\0" + openssh).decode()
    for before, key, after in [
        ('{"key": "-----BEGIN PRIVATE KEY-----\\n', "\\n".join(lines), '\\n-----END PRIVATE KEY-----\\n"}'),
        ("PRIVATE_KEY=", text, ""),
        ("", bare, "\nwords that follow"),
        ("", bare, "\n" + "x" * 50),
        ("-----BEGIN PRIVATE KEY-----", text, "-----END PRIVATE KEY-----"),
        ("key: |\n  ", "\n  ".join(lines), "\n  next: 1"),
        ("k = '", "'\n    '".join(lines), "'"),
        ("", openssh, "\nwords"),
    ]:
        found = [s[1:] for s in secrets.secret_spans(before + key + after) if s[0] == "private_key"]
        assert found == [(len(before), len(before + key))], (before, after)
    both = f"{bare}\n{text}"
    assert len([s for s in secrets.secret_spans(both) if s[0] == "private_key"]) == 2


def test_plain_secret_patterns():
    text = 'é Api_Key = "abcdefghijkl" AKIAABCDEFGHIJKLMN AKIAABC 0123456789abcdef 0123 token: short passwd=0123456789abcdef01'
    found = [(k, text[s:e]) for k, s, e in secrets.secret_spans(text)]
    assert found == [("assign", 'Api_Key = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef"),
                     ("assign", "passwd=0123456789abcdef01"), ("hex", "0123456789abcdef01")]


def test_secrets_of_a_table(table):
    docs = table([None, "", "x" * 300_000 + " 0123456789abcdef", "0123456789abcdef", "0123456789abcdef"], [1, 2, 3, 4, 4])
    assert sorted((r.doc_id, len(r.spans)) for r in secrets.find_secrets(docs).collect()) == [(1, 0), (2, 0), (3, 1), (4, 1), (4, 1)]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_emails_match_the_plain_expression():
    r = random.Random(5)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(r.choices("ab.@-é ", k=14))
        assert [s[1:] for s in personal.pattern_spans(text)] == [m.span() for m in plain.finditer(text)], text


def test_network_addresses_match_the_plain_expression():
    r = random.Random(6)
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(r.choices("12..x", k=16))
        want = [m.span() for m in plain.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in personal.pattern_spans(text) if s[0] == "ip"] == want, text
    assert [s for s in personal.pattern_spans("7" * 300_000) if s[0] == "ip"] == []


# Names, numbers and addresses here are made up for the test.
CARD, PHONE = "4539578763621486", "+1 (555) 010-7788"


def test_field_finds_what_patterns_miss(table):
    seen = [f"call {PHONE} now", f"paid with {CARD}", "from 10.1.2.3", "write to jo@mail.example"] * 40 + ["order 12345678 came"] * 40 + [f"{PHONE}, again {PHONE}"] * 60
    texts = [*seen, f"{CARD} {CARD}", f"ring {PHONE} or 555 010 7788", "order 12345678", None, ""]
    docs = table(texts)
    weights = personal.train_field(docs)
    got = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in personal.find_personal_data(docs, weights).collect()}
    assert got[len(seen)] == ([], [("card", 0, 16), ("card", 17, 33)])
    base, spans = got[len(seen) + 1]
    assert [k for k, *_ in base] == ["phone"] and ("phone", 26, 38) in spans and set(base) <= set(spans)
    assert [got[len(seen) + i] for i in (2, 3, 4)] == [([], [])] * 3
    cleaned = {r.doc_id: r.text for r in personal.redact_personal_data(docs, weights).collect()}
    assert cleaned[len(seen)] == "[CARD] [CARD]" and cleaned[len(seen) + 3] is None and cleaned[len(seen) + 4] == ""
    empty = personal.train_field(docs.limit(0))
    assert personal.find_personal_data(docs, empty).count() == len(texts)
    assert personal.find_personal_data(docs.limit(0), empty).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 50])
def test_field_finds_every_repeat_of_a_known_number(n):
    against = np.full((len(personal.LABELS),) * 2, -1.0)  # the other numbers between speak against it
    against[0], against[:, 0] = 1, 1
    text = f"ring {PHONE}" + ", order 12345678, ring 555 010 7788" * n
    base, weights = [personal.pattern_spans(text)], personal.FieldWeights({}, against, 10.0)
    assert personal.personal_spans([text], base, weights, rounds=0) == base  # only messages carry the label on
    spans, = personal.personal_spans([text], base, weights)
    assert [text[s:e] for _, s, e in spans] == [PHONE] + ["555 010 7788"] * n and {k for k, *_ in spans} == {"phone"}


@pytest.mark.parametrize("text, missed", [
    ("paid 4111 1111 1111 1111 5500 0000 0000 0004 today", ["4111 1111 1111 1111", "5500 0000 0000 0004"]),
    ("in 2020 4111-1111-1111-1111", ["4111-1111-1111-1111"]),
    ("+44 20 7946 0958, here 020 7946 0958 or (020) 7946-0958", ["020 7946 0958", "(020) 7946-0958"]),
    ("+33 1 23 45 67 89, here 01 23 45 67 89 12", ["01 23 45 67 89"]),
    ("+1 (555) 010-7788, also 1-555-010-7788, 5550107788", ["1-555-010-7788", "5550107788"]),
    ("jo@mail.example, that is jo at mail.example, Jo [at] mail [dot] example", ["jo at mail.example", "Jo [at] mail [dot] example"]),
    ("look at mail.example, x @ w.T, jo@mail.example, 5550107788@mail.example, 555 010 7788", []),
    ("1990 1991 1992 1993 1994 1995 1996 1997 1998 1999, 12345678 87654321", []),
])
def test_field_finds_other_spellings(text, missed):
    cards_only = personal.FieldWeights({"16l": np.log([0.02, 0.01, 0.01, 0.95, 0.01])}, np.zeros((5, 5)), 4.0)
    base = personal.pattern_spans(text)
    spans, = personal.personal_spans([text], [base], cards_only)
    assert [text[s:e] for _, s, e in spans if (_, s, e) not in base] == missed


def test_quality_model_learns_from_held_out_rows(spark, table, prose):
    texts = [prose(i, 80) if i % 3 else prose(i, 80).upper().replace(" ", "!! ") for i in range(240)]
    docs = table([*texts, None, "", prose(1, 30_000)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 243 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in range(120, 240)]) > 0.95
    assert quality.keep_good(docs, model).columns == docs.columns
    untaught = quality.train_quality(docs, labels.limit(0))
    assert quality.keep_good(docs, untaught).count() == 243
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_pairs_of_measures_get_tables():
    r = np.random.default_rng(1)
    rows = r.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)  # neither measure tells anything alone
    model = quality.fit_additive(rows[:3000], labels[:3000], rounds=60)
    assert (0, 1) in model.pairs
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
