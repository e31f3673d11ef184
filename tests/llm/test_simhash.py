import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from sanitas.llm.simhash import component_members, fingerprint_links, near_texts

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def components(values, near):
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            best = min(least[b] for b in values if near(a, b))
            changed |= best < least[a]
            least[a] = min(best, least[a])
    return least


def test_equals_plain_definition(spark):
    draw = random.Random(2)
    vocabulary = ["a", "B", "Ärger", "x\u00a0y", "the", "of", "\x1c", "漢字", "K"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " \t\n", "One", "one two", "ONE\vtwo", "a b c", "a\x0cb c "]
    for _ in range(60):
        words = draw.choices(vocabulary, k=draw.choice([5, 60, 400]))
        texts += [" ".join(words), " ".join([*words[:-1], "end"])]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "x"), (3, "One", "x")]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    least = components(range(len(rows)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    smallest = {}
    for at, root in least.items():
        if rows[at][0] is not None:
            smallest[root] = min(smallest.get(root, 10**9), rows[at][0])
    want = Counter((r[0], f"{p:016x}", smallest[least[i]]) for i, (r, p) in enumerate(zip(rows, prints)))
    assert Counter(map(tuple, near_texts(spark.createDataFrame(rows, SCHEMA), 3, 2).collect())) == want


def test_long_postings_lose_no_link(spark):
    draw = random.Random(4)
    base = [draw.getrandbits(63) for _ in range(30)]
    values = set(base)
    for _ in range(900):
        value = base[draw.randrange(3)]
        for _ in range(draw.randint(1, 5)):
            value ^= 1 << draw.randrange(63)
        values.add(value)
    values = sorted(values)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    assert links.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) > 2).count() == 0
    got = {v: v for v in values} | {r.id: r.component for r in component_members(links).collect()}
    assert got == components(values, lambda a, b: (a ^ b).bit_count() <= 2)


def test_empty_table(spark):
    assert near_texts(spark.createDataFrame([], SCHEMA), 3, 2).count() == 0
