import os
import random
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sanitas.llm import jobs, language, toxicity
from sanitas.llm.language import UNSEEN, LanguageScorer, first_of_each, identify
from sanitas.llm.pieces import MARK, backward_trie, ordinary_pieces, vocabulary_model
from sanitas.llm.tokens import token_folder
from sanitas.llm.toxicity import TermAutomaton, TermCounter, ToxicityModel, learn_terms, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = {"wicked": False, "awful": False, "nastily": True, "bad": False, "vile": False, "wreck": True}
    automaton = TermAutomaton(terms)
    draw = random.Random(8)
    words = list(terms) + ["nastilyish", "nastilx", "nstilyish", "wickeds", "icked", "ba", "bads", "", "awfl"]
    for _ in range(3000):
        word = list(draw.choice([*terms, "nastilyish"]))
        for _ in range(draw.randint(1, 2)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "s", "w"])
        words.append("".join(word))

    def plain(word):
        found = [0 for t, stem in terms.items() if word == t or stem and word.startswith(t)]
        for term, stem in terms.items():
            if len(term) >= 4:
                ends = range(1, len(word) + 1) if stem and len(term) >= 7 else [len(word)]
                found += [1 for n in ends if distance(word[:n], term) <= 1]
        return min(found, default=None)

    for word in words:
        assert automaton.edits(word) == plain(word), word


def test_quoted_and_misspelled_terms():
    counter = TermCounter({"idiot": False})
    assert counter.counts("You idiot, you idoit IDIOTT") [:3] == (1, 1, 0)
    assert counter.counts('he was "an idiot" then')[:3] == (0, 0, 1)
    assert counter.counts("she said idiot to him")[:3] == (0, 0, 1)
    assert counter.counts(None) == counter.counts("") == (0, 0, 0, 0)
    assert counter.counts("idiot " * 50_000)[0] == 50_000


def test_digits_and_symbols_in_place_of_letters():
    counter = TermCounter({"idiot": False, "stupid": True, "scum": False}, frozenset({"scam"}), frozenset({"idiot"}))
    for word in ("id1ot", "1diot", "(idi*t)", "idio+!", "st*pid", "st*pidly", "$tupid", "5cum", "scvm", "sc#m,"):
        assert counter.counts(f"you {word} there")[:3] == (0, 1, 0), word
    for word in ("scam", "scam***", "idiom", "id1om", "12", "***", "s***"):
        assert counter.counts(f"you {word} there")[:3] == (0, 0, 0), word


def test_texts_with_only_misspelled_terms_are_toxic(spark):
    # Invented texts; the last ones have no term in its usual spelling.
    nouns = "tree sea lake road moon sun rain snow wind cloud".split()
    line = "the cat and the dog walk over number {} in the green garden of house"
    texts = [line.format(i) for i in range(40)]
    texts += [line.format(i) + f" scum {nouns[i % 10]} scum {nouns[i // 4]}" for i in range(40)]
    texts += [line.format(i) + f" {word} tree {word} sea" for i, word in enumerate(("sc*m", "5cum", "scvm"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 40)) for i in range(80)], "doc_id long, toxic int")
    judged = {r.doc_id: r.predicted for r in jobs.judge_toxicity(docs, labels).collect()}
    assert [judged[i] for i in range(83)] == [0] * 40 + [1] * 43


def test_only_terms_between_their_own_marks_are_quoted():
    counter = TermCounter({"idiot": False})
    long = "one two three four five six seven eight"
    for text in (f'"{long} idiot {long}"', f"„{long} idiot {long}“", f"»{long} idiot {long}«", f"“{long} „a“ idiot {long}”", '" an idiot "'):
        assert counter.counts(text)[:3] == (0, 0, 1), text
    for text in ('"hello" you idiot "bye"', '"hello you idiot', 'a 5" idiot of 6" there', "«hello» you idiot «bye»"):
        assert counter.counts(text)[:3] == (1, 0, 0), text


def test_copies_teach_no_terms():
    clean = [f"plain words about thing{i}" for i in range(60)]
    copies = ["this repeated sentence comes again and again"] * 40
    toxic = [f"the rotter{'s' * (i % 2)} {chr(97 + i)}oes there rotter {chr(97 + i)}oun" for i in range(20)]
    assert set(learn_terms(toxic + copies, clean)) == {"rotter", "rotters"}


def test_scores_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "idiot " * 9, "x")], "doc_id long, text string, score string")
    model = ToxicityModel({"idiot": False}, (-3.0, 3.0, 0.0, 0.0, 0.0))
    assert [round(r.score, 2) for r in score_toxicity(rows, model).collect()] == [0.05, 0.05, 0.98]
    assert score_toxicity(rows.limit(0), ToxicityModel()).count() == 0


def test_word_scores_sum_all_segmentations():
    model = vocabulary_model(token_folder())
    ids, draw = ordinary_pieces(model), random.Random(6)
    words = ["there", "in", "zz", "their", "qéx"]
    parts = {(MARK + w)[i:j] for w in words for i, j in product(range(7), repeat=2) if i < j} & set(ids)
    rows = [(lang, ids[p], draw.random()) for p in sorted(parts) for lang in ("a", "b") if draw.random() < 0.8]
    scorer = LanguageScorer(backward_trie(model), pd.DataFrame(rows, columns=["lang", "piece", "weight"]))
    weight = {(lang, piece): w for lang, piece, w in rows}
    known = {piece for _, piece, _ in rows}

    def total(word, lang):
        if not word:
            return 1.0
        cuts = [word[i:] for i in range(len(word)) if ids.get(word[i:]) in known]
        if not cuts:
            return total(word[:-1], lang) * UNSEEN
        return sum(total(word[: -len(c)], lang) * weight.get((lang, ids[c]), UNSEEN) for c in cuts)

    want = np.log([[total(MARK + w, lang) for lang in ("a", "b")] for w in words])
    assert np.allclose(scorer.word_scores(words), want)


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    told = jobs.document_languages(spark, sf_mid).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).where("toxic is not null")
    told = jobs.document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id")
    assert told.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_null_and_repeated_ids_do_not_swell_what_is_learned(spark, monkeypatch):
    ids = F.when(F.col("id") % 2 == 0, F.lit(7))
    docs = spark.range(4000).select(ids.alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"), F.lit("en").alias("lang"))
    sizes = []

    def learn(toxic, clean):
        sizes.append((len(toxic), len(clean)))
        return {}

    monkeypatch.setattr(toxicity, "learn_terms", learn)
    toxicity.fit_toxicity(docs, spark.createDataFrame([(7, 1), (None, 1)], "doc_id long, toxic int"))
    assert sizes == [(toxicity.FITTED_TEXTS, 0)]

    # Each text learned from adds one to the total of the counted words.
    monkeypatch.setattr(language, "vocabulary_model", lambda folder: b"")
    monkeypatch.setattr(language, "backward_trie", lambda model: {})
    monkeypatch.setattr(language, "fit_pieces", lambda words, trie: {0: float(sum(words.values()))})
    assert 0 < language.fit_languages(docs, "")["weight"].item() <= language.FITTED_TEXTS
    first = first_of_each(docs, "doc_id", "text", toxicity.FITTED_TEXTS)
    assert "WindowGroupLimit" in first._jdf.queryExecution().executedPlan().toString()


def test_languages_of_odd_rows(spark):
    texts = [None, "", "12 !?", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    nothing = pd.DataFrame({"lang": [], "piece": [], "weight": []})
    assert {r.lang_pred for r in identify(docs, nothing, token_folder()).collect()} == {"und"}
    got = jobs.judge_language(docs.unionByName(docs.withColumn("text", F.lit("the words")))).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "en", "en", "en", "en"]
