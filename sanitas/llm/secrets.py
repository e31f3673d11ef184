"""Secret scanning through a trigram index.

A text can only match a rule's regular expression if it holds certain runs of
three characters.  Which ones is derived from the expression as a Boolean
query.  The index lists, for every trigram in these queries, the texts that
hold it; intersecting the lists leaves few texts for each rule, and only these
are searched with the expression itself.  A rule without mandatory trigrams is
searched in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The standard library's parser of regular expressions.
_parse = re._parser.parse
# Spellings of one part of an expression that are told apart.
_SPELLINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and how long a group of a match must be.

    The expression has to mean the same in Java and in Python and must not
    match the empty text.  Matches are found first and dropped afterwards if
    the group is shorter than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# A query is a list of clauses that all hold; a clause is a set of
# alternatives, each a set of trigrams that occur together.
Query = list[frozenset[frozenset[str]]]


def _trigrams(texts: set[str]) -> Query:
    """What is known of a text that contains one of ``texts``."""
    options = {frozenset(t[i : i + 3].lower() for i in range(len(t) - 2)) for t in texts}
    if frozenset() in options:
        return []
    return [frozenset(o for o in options if not any(other < o for other in options))]


def _analyse(parsed) -> tuple[set[str] | None, Query]:
    """All spellings of a parsed expression if they are few, and a query that its matches fulfil."""
    runs: set[str] = {""}
    exact, query = True, []
    for op, value in parsed:
        name = str(op)
        spellings, inner = None, []
        if name == "LITERAL":
            spellings = {chr(value)}
        elif name == "SUBPATTERN":
            spellings, inner = _analyse(value[3])
        elif name == "BRANCH":
            parts = [_analyse(part) for part in value[1]]
            if all(p[0] is not None for p in parts):
                spellings = set().union(*(p[0] for p in parts))
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            spellings = {chr(code) for _, code in value}
        elif name == "MAX_REPEAT":
            least, most, part = value
            once, inner = _analyse(part)
            inner = inner if least else []
            if once is not None and most == 1:
                spellings = once | {""} if least == 0 else once
            elif once is not None and least == most <= 8:
                spellings = {"".join(p) for p in product(once, repeat=least)} if len(once) == 1 else None
        query += inner
        joined = {a + b for a in runs for b in spellings} if spellings is not None else None
        if joined is not None and len(joined) <= _SPELLINGS:
            runs = joined
        else:
            query += _trigrams(runs)
            runs, exact = spellings or {""}, False
    if exact:
        return runs, []
    return None, query + _trigrams(runs)


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that every text matching ``pattern`` must hold."""
    spellings, query = _analyse(_parse(pattern))
    return _trigrams(spellings) if spellings is not None else query


def _fulfils(held: str, query: Query) -> Column:
    def together(trigrams: frozenset[str]) -> Column:
        return reduce(Column.__and__, (F.array_contains(held, t) for t in sorted(trigrams)))

    return reduce(Column.__and__, (reduce(Column.__or__, map(together, sorted(c, key=sorted))) for c in query))


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, key)``: the texts that hold each of ``trigrams``, in any case."""
    lowered = texts.select("key", F.lower("text").alias("lowered"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    return lowered.select(F.explode(held).alias("trigram"), "key")


def _matches(texts: DataFrame, rules: dict[int, SecretRule]) -> DataFrame:
    """Spans of all ``rules``, by their order, in one pass over ``texts``.

    ``texts`` has a column ``rules`` with those to search each text for.
    Offsets are running sums over the pieces between and inside matches.
    """

    def parts(order: int, rule: SecretRule) -> Column:
        matches = F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)),
            lambda m: F.struct(
                F.length(m).alias("size"), F.length(F.regexp_extract(m, rule.pattern, rule.group)).alias("value")
            ),
        )
        gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
        wanted = F.array_contains("rules", order) & F.rlike("text", F.lit(rule.pattern))
        return F.struct(
            F.lit(order).alias("order"),
            F.lit(rule.kind).alias("kind"),
            F.when(wanted, F.arrays_zip(gaps.alias("gap"), matches.alias("match"))).alias("parts"),
        )

    searched = texts.select("key", F.explode(F.array(*(parts(i, rule) for i, rule in rules.items()))).alias("found"))
    each = searched.select("key", "found.order", "found.kind", F.posexplode("found.parts").alias("at", "part"))
    size = F.col("part.match.size")
    end = F.sum(F.col("part.gap") + size).over(Window.partitionBy("key", "order").orderBy("at"))
    least = F.element_at(F.create_map(*(F.lit(x) for i, r in rules.items() for x in (i, r.min_length))), F.col("order"))
    return (
        each.where("part.match is not null")
        .select("key", "order", "kind", (end - size).alias("start"), end.alias("end"), F.col("part.match.value").alias("value"))
        .where(F.col("value") >= least)
        .drop("value")
    )


def _keyed(docs: DataFrame, id_col: str, text_col: str, *others) -> DataFrame:
    """``(key, text)`` rows; the key tells apart different texts of a repeated or null id."""
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(F.struct(F.col(id_col), F.xxhash64(text)).alias("key"), text.alias("text"), *others)


def secret_spans(docs: DataFrame, rules: list[SecretRule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(key, order, kind, start, end)``: every secret, in code points with the end exclusive.

    ``key`` holds the document's id and a hash of its text, so a repeated row
    is scanned as one; ``order`` is the rule's place in ``rules``.  Matches of
    one rule are leftmost and do not overlap.  Null texts hold nothing.
    """
    texts = _keyed(docs, id_col, text_col)
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for option in clause for t in option})
    found = []
    indexed = {i: rule for i, rule in enumerate(rules) if queries[i]}
    if indexed:
        held = trigram_index(texts, trigrams).groupBy("key").agg(F.collect_set("trigram").alias("held"))
        fits = F.array_compact(F.array(*(F.when(_fulfils("held", queries[i]), F.lit(i)) for i in indexed)))
        wanted = held.select("key", fits.alias("rules")).where(F.size("rules") > 0)
        found.append(_matches(texts.join(wanted, "key").dropDuplicates(["key"]), indexed))
    others = {i: rule for i, rule in enumerate(rules) if not queries[i]}
    if others:
        hit = reduce(Column.__or__, (F.rlike("text", F.lit(rule.pattern)) for rule in others.values()))
        hits = texts.where(hit).dropDuplicates(["key"])
        found.append(_matches(hits.withColumn("rules", F.array(*map(F.lit, others))), others))
    return reduce(DataFrame.unionByName, found)


def scan_documents(docs: DataFrame, rules: list[SecretRule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, found)`` for every row of ``docs``.

    ``found`` lists structs ``start, order, kind, end`` by start, then rule;
    it is empty for texts that are null or hold no secret.  Repeated rows and
    null ids get their own results, other columns are ignored, and an empty
    table gives an empty result.
    """
    spans = secret_spans(docs, rules, id_col, text_col)
    lists = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("found"))
    keys = _keyed(docs, id_col, text_col, F.col(id_col).alias("id")).select("key", "id")
    none = F.array().cast(lists.schema["found"].dataType)
    return keys.join(lists, "key", "left").select(F.col("id").alias(id_col), F.coalesce("found", none).alias("found"))


def redact(
    docs: DataFrame, rules: list[SecretRule], mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every secret, or run of overlapping secrets, replaced by ``mark``.

    All rows and columns are kept; texts without secrets, null ones too, stay as they are.
    """
    spans = secret_spans(docs, rules, id_col, text_col)
    before = Window.partitionBy("key").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    lists = gaps.groupBy("key").agg(
        F.array_sort(F.collect_list(F.when((F.col("start") >= F.col("from")), F.struct("from", "start")))).alias("gaps"),
        F.max("end").alias("last"),
    )
    kept = F.transform("gaps", lambda g: F.substring(F.col("text"), g["from"] + 1, g["start"] - g["from"]))
    rest = F.substring(F.col("text"), F.col("last") + 1, F.length("text"))
    clean = F.concat(F.array_join(kept, mark), F.lit(mark), rest)
    rows = _keyed(docs, id_col, text_col, F.struct("*").alias("row")).join(lists, "key", "left")
    new = F.when(F.col("gaps").isNotNull(), clean).otherwise(F.col("row")[text_col])
    return rows.select(*(new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
