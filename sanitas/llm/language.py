"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
found by a forward pass in which distinct words share their prefixes.  A
text's language is the one that makes its words most probable.
"""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.llm.memory import WordMemory
from sanitas.llm.pieces import END, MARK, backward_trie, vocabulary_model, walk_prefixes

UNDETERMINED = "und"
# The model is fitted on at most this many texts of each language, none longer
# than the given number of characters, in so many rounds.
FITTED_TEXTS = 300
FITTED_LENGTH = 20_000
ROUNDS = 2
# Probability of a piece, or of a character without one, that a language never shows.
UNSEEN = 1e-7
# Longer words are scored in parts of this size, which keeps products above zero.
WORD_PART = 32

_LETTER = re.compile(r"[^\W\d_]")
# Memory for the scores of remembered words.
REMEMBERED_BYTES = 32 << 20
_WORDS_AT_ONCE = 8_192
_TEXT_AT_ONCE = 1 << 21


def word_parts(text: str) -> list[str]:
    """Lower-case words, cut where very long."""
    words = text.lower().split()
    if len(max(words, key=len, default="")) >= WORD_PART:
        words = [w[i : i + WORD_PART - 1] for w in words for i in range(0, len(w), WORD_PART - 1)]
    return words


def fit_pieces(words: Counter, trie: dict, rounds: int = ROUNDS) -> dict[int, float]:
    """Probabilities of the pieces in ``words``, by expectation maximisation over all segmentations."""
    weights: dict[int, float] = {}
    for turn in range(rounds + 1):
        totals: Counter = Counter()

        def step(word: str, end: int, values: list) -> tuple[float, list]:
            node, at, total, cuts = trie, end - 1, 0.0, []
            while at >= 0 and (node := node.get(word[at])) is not None:
                if (piece := node.get(END)) is not None:
                    # The first round has no weights yet and prefers few, long pieces.
                    share = values[at][0] * (weights.get(piece, 0.0) if turn else 1e-3)
                    total += share
                    cuts.append((at, piece, share))
                at -= 1
            return (total, cuts) if total else (values[end - 1][0] * UNSEEN, [(end - 1, -1, 1.0)])

        for word, values in walk_prefixes(words, (1.0, []), step):
            flow = [0.0] * len(word) + [float(words[word])]
            for end in range(len(word), 0, -1):
                total, cuts = values[end]
                if flow[end] > 1e-6:
                    scale = flow[end] / (total if cuts[0][1] >= 0 else 1.0)
                    for at, piece, share in cuts:
                        flow[at] += share * scale
                        totals[piece] += share * scale
        totals.pop(-1, None)
        whole = sum(totals.values())
        weights = {piece: n / whole for piece, n in totals.items()}
    return weights


class LanguageScorer:
    """Scores texts with the piece probabilities of every language.

    The pieces form a trie from their last character to their first, held as
    a table, so that many words take each step of the forward pass together.
    """

    def __init__(self, trie: dict, weights: pd.DataFrame):
        self.languages = sorted(weights["lang"].unique())
        table = weights.pivot(index="piece", columns="lang", values="weight").reindex(columns=self.languages)
        learned = dict(zip(table.index, table.fillna(0.0).clip(lower=UNSEEN).to_numpy()))
        nodes, shares, codes = [{}], [np.zeros(len(self.languages))], {}

        def add(node: dict, at: int) -> None:
            for char, child in node.items():
                if char != END and _holds(child, learned):
                    nodes[at][codes.setdefault(char, len(codes) + 1)] = len(nodes)
                    nodes.append({})
                    shares.append(learned.get(child.get(END), shares[0]))
                    add(child, len(nodes) - 1)

        add(trie, 0)
        self._codes = np.zeros(0x110000, dtype="int16")
        for char, code in codes.items():
            self._codes[ord(char)] = code
        # Node 0 is the root at the start of a walk and a dead end afterwards.
        self._next = np.zeros((len(nodes), len(codes) + 1), dtype="int32")
        for at, children in enumerate(nodes):
            self._next[at, list(children)] = list(children.values())
        self._shares = np.array(shares)
        self.known = WordMemory(REMEMBERED_BYTES)
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.known.forget()
        self._scores = np.zeros((0, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Logarithm of each word's probability in every language."""
        chars = np.array([MARK + w for w in words], dtype=f"U{WORD_PART}").view("u4").reshape(len(words), WORD_PART)
        codes, sizes = self._codes[chars], np.array([len(w) + 1 for w in words])
        forward = np.zeros((WORD_PART + 1, len(words), len(self.languages)))
        forward[0] = 1
        for end in range(1, sizes.max() + 1):
            rows = np.flatnonzero(sizes >= end)
            node = np.zeros(len(rows), dtype="int32")
            for start in range(end - 1, -1, -1):
                node = self._next[node, codes[rows, start]]
                alive = node > 0
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break
                forward[end, rows] += forward[start, rows] * self._shares[node]
            lost = np.flatnonzero((forward[end, :, 0] == 0) & (sizes >= end))
            forward[end, lost] = forward[end - 1, lost] * UNSEEN
        return np.log(forward[sizes, np.arange(len(words))])

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """How probable each language is for each text."""
        split = [word_parts(text) for text in texts]
        if self.known.make_room():
            self.forget()
        new: set[str] = set()
        for words in split:
            new |= self.known.unknown(words)
        ordered = sorted(new, key=len)
        for at, word in enumerate(ordered, len(self._scores)):
            self.known.learn(word, at)
        parts = [self.word_scores(ordered[i : i + _WORDS_AT_ONCE]) for i in range(0, len(ordered), _WORDS_AT_ONCE)]
        self._scores = np.vstack([self._scores, *parts])
        total = np.zeros((len(texts), len(self.languages)))
        for i, words in enumerate(split):
            total[i] = self._scores[np.fromiter(map(self.known.found.__getitem__, words), "int64", len(words))].sum(axis=0)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _holds(node: dict, pieces: dict) -> bool:
    return node.get(END) in pieces or any(char != END and _holds(child, pieces) for char, child in node.items())


@lru_cache(maxsize=1)
def _scorer(model: bytes, weights: bytes) -> LanguageScorer:
    table = pd.read_json(io.BytesIO(weights), orient="split", dtype={"lang": str})
    return LanguageScorer(backward_trie(model), table)


def first_of_each(rows: DataFrame, group: str, order: str, most: int) -> DataFrame:
    """The ``most`` first rows of each group; up to 1,000, Spark leaves out others before it shuffles."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")


def fit_languages(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> pd.DataFrame:
    """``lang, piece, weight``: piece probabilities of every language in ``docs``.

    Of each language at most ``FITTED_TEXTS`` texts are used, picked by a hash
    of id and text, so null and repeated ids do no harm; those that are null or
    longer than ``FITTED_LENGTH`` are not.
    The number of languages has to be small, as the driver holds the pieces of all.
    """
    model = vocabulary_model(tokenizer_dir)
    known = docs.where(F.col(lang_col).isNotNull())
    counts = known.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 20)) / F.lit(float(1 << 20))
    texts = (
        known.where(F.length(text_col) <= FITTED_LENGTH)
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), place.alias("place"))
        .join(F.broadcast(counts), "lang")
        .where(F.col("place") * F.col("n") < FITTED_TEXTS)
        .select("lang", "text", "place")
    )
    texts = first_of_each(texts, "lang", "place", FITTED_TEXTS).select("lang", "text")

    def fitted(sample: pd.DataFrame) -> pd.DataFrame:
        words = Counter(MARK + w for text in sample["text"] for w in word_parts(text))
        weights = fit_pieces(words, backward_trie(model)) if words else {}
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "piece": list(weights), "weight": list(weights.values())})

    return texts.groupBy("lang").applyInPandas(fitted, "lang string, piece int, weight double").toPandas()


def identify(docs: DataFrame, weights: pd.DataFrame, tokenizer_dir: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if no language was learned.  All columns are kept, but those
    with the two new names are replaced.  Repeated rows stay repeated.
    """
    model, table = vocabulary_model(tokenizer_dir), weights.to_json(orient="split", double_precision=15).encode()

    learned = len(weights) > 0

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            texts = texts.reset_index(drop=True)
            lettered = texts[[t is not None and bool(_LETTER.search(t)) for t in texts]]
            if learned:
                scorer = _scorer(model, table)
                for _, part in lettered.groupby(lettered.str.len().cumsum() // _TEXT_AT_ONCE):
                    odds = scorer.probabilities(part.to_list())
                    out.loc[part.index, "lang_pred"] = [scorer.languages[i] for i in odds.argmax(axis=1)]
                    out.loc[part.index, "score"] = odds.max(axis=1)
            yield out
        if learned:
            # Workers go on to other tasks.
            _scorer(model, table).forget()

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text_col)).alias("_language")).select(*kept, "_language.*")


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its id; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
