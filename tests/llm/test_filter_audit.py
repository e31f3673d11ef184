"""The filter audit against filtering row by row in every order."""

import random
import re
from collections import Counter
from itertools import permutations

from sanitas.llm import jobs


def failing(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def by_hand(rows, labels):
    """Applies the filters one after the other, as a plain loop over documents."""
    docs = []
    for doc_id, text, source in rows:
        fails = failing(text or "")
        fails["E"] = any((t or "") == (text or "") and None not in (i, doc_id) and i < doc_id for i, t, _ in rows)
        docs.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    out, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone, before = [d for d in left if d[1][name]], left
                left = [d for d in left if not d[1][name]]
                earlier = [d for d in docs if d[0] == part and d not in before and d[1][name]]
                only = sum(d[0] == part and [f for f in "ABCDE" if d[1][f]] == [name] for d in docs)
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(earlier), only, sum(d[2] for d in gone), sum(d[3] for d in gone)
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_every_order_equals_filtering_row_by_row(spark, scratch):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(90)] + ["Big", "LOUD", "50%", "a#b"]
    texts = [" ".join(draw.choices(vocabulary[: draw.choice([40, 90, 92, 94])], k=draw.choice([5, 49, 50, 70]))) for _ in range(25)]
    texts += ["", None, " \t\x0b", "\u00a0 nbsp", "\U0001f600" * 60 + " A B C D"]
    rows = [(i, draw.choice(texts), draw.choice(["a", "b", None])) for i in range(60)]
    rows += [(None, texts[0], "a"), (None, texts[0], "b"), (7, texts[1], "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 AS n", "'g' AS good", "'p' AS part", "'w' AS words"
    ).write.parquet(f"{scratch}/documents.parquet")
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 60, 2)}
    spark.createDataFrame([(i, *l) for i, l in labels.items()] + [(99, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet"
    )
    found = jobs.filter_orders(spark, scratch)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows_found = found.collect()
    assert len(rows_found) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows_found} == by_hand(rows, labels)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert jobs.filter_orders(spark, scratch).count() == 0
