import random
import re

from sanitas.llm.jobs import SECRET_RULES
from sanitas.llm.secrets import redact, scan_documents, trigram_query

SCHEMA = "doc_id long, text string, found string, key string"


def plain(text):
    spans = []
    for order, rule in enumerate(SECRET_RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.min_length:
                spans.append((m.start(), order, rule.kind, m.end()))
    return sorted(spans)


def texts():
    """Invented credentials between words, none of them real."""
    draw = random.Random(9)
    parts = ["password: ", "PassWd=", "api_key = '", "APIKEY\":\"", "token", "secret=token: abcdefghij", "a1B2c3D4e5", "short",
             "AKIA" + "Q7" * 8, "AKIAAKIA", "0f" * 16, "deadbeef", " ", "\n", "é漢😀", "=", "secret ==abcdefgh", "the cat",
             "ghp_" + "a1" * 18, "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\nMIIb0+/" * 3, "eyJhbGciOi.eyJzdWIiOi.c2lnbmF0dXJl"]
    out = [None, "", "password=" + "x" * 200_000, "token=abcdefgh " * 3000]
    return out + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(300)]


def test_spans_equal_plain_search(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts())]
    rows += [rows[2], (None, "token=abcdefgh", "x", "y"), (5, "token=another1", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = [(r.doc_id, tuple((s.start, s.order, s.kind, s.end) for s in r.found)) for r in scan_documents(docs, SECRET_RULES).collect()]
    assert sorted(got, key=repr) == sorted(((r[0], tuple(plain(r[1]))) for r in rows), key=repr)
    assert scan_documents(docs.limit(0), SECRET_RULES).count() == 0


def test_redaction_replaces_joined_spans_once(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts())]
    clean = {r.doc_id: r.text for r in redact(spark.createDataFrame(rows, SCHEMA), SECRET_RULES).collect()}
    for doc_id, text, *_ in rows:
        want, end = "", 0
        for start, _, _, stop in plain(text):
            if start >= end:
                want += text[end:start] + "[secret]"
            end = max(end, stop)
        assert clean[doc_id] == (want + text[end:] if end else text)


def test_whole_private_keys_are_redacted(spark):
    # Made-up key bodies: random characters that open nothing.
    draw = random.Random(4)
    lines = ["".join(draw.choices("ABCXYZabcxyz0123456789+/", k=64)) for _ in range(400)] + ["q8Zk3w=="]
    pgp = "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: Made-Up v1\n\n"
    rsa = "-----BEGIN RSA PRIVATE KEY-----\n"
    encrypted = rsa + "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    body, end = "\n".join(lines), "\n-----END RSA PRIVATE KEY-----"
    keys = [
        rsa + body + end,
        encrypted + body + end,
        (rsa + body + end).replace("\n", "\\n"),
        (rsa + body + end).replace("\n", "\r\n> "),
        pgp + body + "\n=aB3d\n-----END PGP PRIVATE KEY BLOCK-----",
        rsa + body,
        encrypted + body,
        pgp + body + "\n=aB3d",
        (rsa + body).replace("\n", "\\n"),
        (rsa + body).replace("\n", " "),
    ]
    rows = [(i, f"see well-known {key}\n\nThanks - a-b", "x", "y") for i, key in enumerate(keys)]
    rows.append((len(keys), f"{rsa}{body}\n\nand then\n{keys[0]}", "x", "y"))
    # A header without an end before much hyphenated text.
    rows.append((len(rows), rsa + "\na-b c" * 50_000, "x", "y"))
    clean = [r.text for r in redact(spark.createDataFrame(rows, SCHEMA), SECRET_RULES).orderBy("doc_id").collect()]
    assert clean[:-2] == ["see well-known [secret]\n\nThanks - a-b"] * len(keys)
    assert clean[-2:] == ["[secret]\n\nand then\n[secret]", "[secret]\n" + "\na-b c" * 50_000]


def test_queries_hold_for_matches():
    assert trigram_query("[0-9a-f]+") == [] == trigram_query("ab|password")
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({frozenset({"aki", "kia"})})]
    assert trigram_query("(tok|abc?)[x]*end") == [frozenset({frozenset({"end"})})]
    for rule in SECRET_RULES:
        for text in filter(None, texts()):
            if re.search(rule.pattern, text):
                lowered = text.lower()
                assert all(any(all(t in lowered for t in o) for o in clause) for clause in trigram_query(rule.pattern))
