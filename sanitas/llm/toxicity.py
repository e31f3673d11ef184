"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

Terms are learned from labelled texts: whole words, and stems whose endings
vary.  A Levenshtein automaton intersected with the trie of terms finds them
in misspelled words too.  It is built state by state as words need it, and
most words leave it after a few characters.  Around each term found, a window
of words tells whether it is being reported or used; terms between quotation marks
are quoted.  A logistic model weighs the counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.language import first_of_each
from sanitas.llm.memory import WordMemory

# At most this many texts of each class are learned from, none longer than the
# given number of characters, and at most this many terms are kept.
FITTED_TEXTS = 1_000
FITTED_LENGTH = 20_000
MOST_TERMS = 1_000
# A term occurs in this share of the toxic texts, and so many times as often there as in others.
TERM_SHARE, TERM_RATIO = 0.02, 12
SHORTEST_TERM, LONGEST_TERM = 4, 24
# Terms from this length on are also found with one edit.  Stems have to be longer
# to match the beginning of a word so, unless a digit or symbol shows the edit.
MISSPELLED_FROM, MISSPELLED_STEM_FROM = 4, 7
# Words on either side of a term that can report it.
WINDOW = 6

_PART = re.compile(r"[^\W\d_]+")
# What stands around words: punctuation, and any symbols.
_PUNCTUATION = ".,:;!?…'’‘()[]{}<>-–—_\"“”„«»‹›"
_AROUND = re.compile(r"^[\W_]+|[\W_]+$")
# Opening quotation marks, each with those that close it.
_CLOSED_BY = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«»", "‹": "›", "›": "‹›"}
_QUOTES = frozenset(_CLOSED_BY)
# Words that report what somebody else said, in English, German, French and Spanish.
_REPORTING = frozenset(
    "said says wrote called quote quoted reported sagte schrieb nannte zitat zitiert "
    "dit écrit appelé citation cité dijo escribió llamó cita citado".split()
)
# Memory for remembered words.
REMEMBERED_BYTES = 48 << 20


class TermAutomaton:
    """The words within one edit of a lexicon's terms; a stem also matches longer words.

    A state is a set of trie positions, each with the edit made so far: none, one
    that a digit or symbol in the word shows, or one among letters.
    """

    _SHOWN, _AMONG_LETTERS = 1, 2

    def __init__(self, terms: dict[str, bool], crowded: frozenset[str] = frozenset()):
        """``terms`` maps each term to whether it is a stem; in ``crowded`` ones only a digit or symbol shows an edit."""
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[tuple[bool, int, bool] | None] = [None]
        self._reach = [0]
        for term, stem in sorted(terms.items()):
            node = 0
            for char in term:
                self._reach[node] = max(self._reach[node], len(term))
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                    self._ends.append(None)
                    self._reach.append(0)
                node = self._children[node][char]
            self._reach[node] = max(self._reach[node], len(term))
            self._ends[node] = (stem, len(term), term in crowded)
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        # For each state: edits of a term that ends here, and of a stem that does.
        self._whole: list[int | None] = []
        self._stem: list[int | None] = []
        self._start = self._state(frozenset({(0, 0)}))

    def _state(self, positions: frozenset) -> int:
        """The number of a state; skipping a character of the term costs an edit."""
        skipped = {(child, self._AMONG_LETTERS) for node, edit in positions if not edit and self._reach[node] >= MISSPELLED_FROM
                   for child in self._children[node].values()}
        positions = positions | skipped
        if positions not in self._states:
            self._states[positions] = len(self._sets)
            self._sets.append(positions)
            self._moves.append({})
            ended = [(*self._ends[n], edit) for n, edit in positions if self._ends[n]]
            ended = [
                (stem, size, edit) for stem, size, crowded, edit in ended
                if not edit or size >= MISSPELLED_FROM and not (crowded and edit == self._AMONG_LETTERS)
            ]
            begun = [edit for stem, size, edit in ended if stem and (edit < self._AMONG_LETTERS or size >= MISSPELLED_STEM_FROM)]
            self._whole.append(min((min(edit, 1) for *_, edit in ended), default=None))
            self._stem.append(min((min(edit, 1) for edit in begun), default=None))
        return self._states[positions]

    def _move(self, state: int, char: str) -> int:
        out = set()
        made = self._AMONG_LETTERS if char.isalpha() else self._SHOWN
        for node, edit in self._sets[state]:
            if char in self._children[node]:
                out.add((self._children[node][char], edit))
            if not edit and self._reach[node] >= MISSPELLED_FROM:
                out.add((node, made))
                out.update((child, made) for child in self._children[node].values())
        new = self._moves[state][char] = self._state(frozenset(out)) if out else -1
        return new

    def edits(self, word: str) -> int | None:
        """Edits between ``word`` and the nearest term, or None beyond one."""
        state, best = self._start, None
        for char in word:
            new = self._moves[state].get(char)
            state = self._move(state, char) if new is None else new
            if state < 0:
                return best
            found = self._stem[state]
            if found is not None:
                if not found:
                    return 0
                best = found
        found = self._whole[state]
        return best if found is None else found


@dataclass
class ToxicityModel:
    """Terms, each with whether it is a stem, the weights of their counts, and what ``learn_lookalikes`` tells of them."""

    terms: dict[str, bool] = field(default_factory=dict)
    weights: tuple[float, ...] = (-4.0, 0.0, 0.0, 0.0, 0.0)
    lookalikes: frozenset[str] = frozenset()
    crowded: frozenset[str] = frozenset()


def quoted_words(words: list[str]) -> np.ndarray:
    """Which words stand between an opening quotation mark and the one that closes it.

    A mark opens before the letters of a word; one that is never closed quotes nothing.
    """
    inside = np.zeros(len(words), dtype=bool)
    opened: dict[str, int] = {}
    for at, word in enumerate(words):
        if _QUOTES.isdisjoint(word):
            continue
        lettered = [i for i, char in enumerate(word) if char.isalnum()]
        for i, char in enumerate(word):
            if char not in _QUOTES:
                continue
            leads = bool(lettered) and i < lettered[0]
            opener = next((o for o in reversed(opened) if char in _CLOSED_BY[o] and not (leads and o == char)), None)
            if opener is not None:
                inside[opened.pop(opener) : at + 1] = True
            elif leads or not lettered:
                opened[char] = at
    return inside


class TermCounter:
    """Counts a text's terms: used exactly, used misspelled, and quoted; and its words."""

    def __init__(self, terms: dict[str, bool], lookalikes: frozenset[str] = frozenset(), crowded: frozenset[str] = frozenset()):
        """``lookalikes`` are words of their own, however close to a term."""
        self._automaton = TermAutomaton(terms, crowded)
        self._lookalikes = lookalikes
        self._known = WordMemory(REMEMBERED_BYTES)

    def _look_up(self, word: str) -> int:
        parts = set(_PART.findall(word))
        if word not in parts:
            # A digit or symbol can stand for a letter, also for the first or last one.
            parts |= {word.strip(_PUNCTUATION), _AROUND.sub("", word)}
        found = [(part, self._automaton.edits(part)) for part in parts]
        close = any(edits and _AROUND.sub("", part) not in self._lookalikes for part, edits in found)
        return 1 if any(edits == 0 for _, edits in found) else 2 * close

    def counts(self, text: str | None) -> tuple[int, int, int, int]:
        words = (text or "").lower().split()
        known = self._known
        known.make_room()
        for word in known.unknown(words):
            known.learn(word, self._look_up(word))
        found = np.fromiter(map(known.found.__getitem__, words), "int8", len(words))
        exact = close = quoted = 0
        places = np.flatnonzero(found)
        inside = quoted_words(words) if len(places) else found
        for at in places:
            if inside[at] or self._is_reported(words, int(at)):
                quoted += 1
            elif found[at] == 1:
                exact += 1
            else:
                close += 1
        return exact, close, quoted, len(words)

    @staticmethod
    def _is_reported(words: list[str], at: int) -> bool:
        before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
        return bool(_REPORTING.intersection(w.strip(".,:;") for w in (*before, *after)))


# What the weights are before any text is seen: misspelled terms weigh like
# others unless labelled texts show that they turn up by chance.
_PRIOR = np.array([-4.0, 2.0, 2.0, 0.2, 1.0])


def _features(counts) -> np.ndarray:
    """A constant, terms used exactly, misspelled and quoted, and terms used per hundred words."""
    exact, close, quoted, words = np.array(counts, dtype=float).reshape(-1, 4).T
    share = 100 * (exact + close) / (words + 50)
    return np.column_stack([np.ones(len(exact)), *map(np.log1p, (exact, close, quoted, share))])


def learn_terms(toxic: list[str], clean: list[str]) -> dict[str, bool]:
    """Words and stems that are frequent in toxic texts and rare in clean ones."""

    def spread(texts: list[str]) -> tuple[Counter, Counter, Counter]:
        """Texts by the beginnings and by the whole words in them, and how often each word occurs."""
        starts, wholes, uses = Counter(), Counter(), Counter()
        for text in texts:
            words = Counter(w[:LONGEST_TERM] for w in _PART.findall(text.lower()) if len(w) >= SHORTEST_TERM)
            uses.update(words)
            wholes.update(words.keys())
            starts.update({w[:n] for w in words for n in range(SHORTEST_TERM, len(w) + 1)})
        return starts, wholes, uses

    def beginnings(uses: Counter) -> Counter:
        out: Counter = Counter()
        for word, n in uses.items():
            for size in range(SHORTEST_TERM, len(word) + 1):
                out[word[:size]] += n
        return out

    (starts, wholes, uses), (_, _, clean_uses) = spread(toxic), spread(clean)
    start_uses, clean_start_uses = beginnings(uses), beginnings(clean_uses)
    least = max(3, TERM_SHARE * len(toxic))
    scale = TERM_RATIO * len(toxic) / max(1, len(clean))

    longer: Counter = Counter()
    for start, n in starts.items():
        longer[start[:-1]] = max(longer[start[:-1]], n)
    found: dict[str, bool] = {}
    for start, n in sorted(starts.items(), key=lambda item: (len(item[0]), item[0])):
        if n < least or any(found.get(start[:i]) for i in range(SHORTEST_TERM, len(start))):
            continue
        # A stem ends where its words part; a whole word hardly ever goes on.
        if wholes[start] >= 0.8 * n and uses[start] > scale * clean_uses[start]:
            found[start] = False
        elif longer[start] < 0.8 * n and start_uses[start] > scale * clean_start_uses[start]:
            found[start] = True

    # Copies of one text repeat its other words too, but always before the same next word.
    followers: dict[str, set[str]] = {term: set() for term in found}
    for text in toxic:
        words = _PART.findall(text.lower())
        for word, after in zip(words, [*words[1:], ""]):
            for n in range(SHORTEST_TERM, min(len(word), LONGEST_TERM) + 1):
                if word[:n] in followers:
                    followers[word[:n]].add(after)
    used = {term: len(after) for term, after in followers.items() if len(after) >= least}
    return {term: found[term] for term in sorted(used, key=lambda term: (-used[term], term))[:MOST_TERMS]}


def learn_lookalikes(terms: dict[str, bool], toxic: list[str], clean: list[str]) -> tuple[frozenset[str], frozenset[str]]:
    """Words one edit from a term that are no misspellings, and terms with too many of them.

    The words are those that several clean texts use, and that are not as
    typical of toxic ones as a term has to be.  Words of a single clean text tell how often texts not
    seen yet hold further ones; where that is not rare beside the term's own
    use in toxic texts, a word close to the term says nothing.
    """
    automaton = TermAutomaton(terms)
    bad, good = ([set(_PART.findall(text.lower())) for text in texts] for texts in (toxic, clean))
    bad_texts, good_texts = (Counter(w for words in texts for w in words) for texts in (bad, good))
    uses = Counter(
        term for words in bad
        for term in terms.keys() & {w[:n] for w in words for n in range(SHORTEST_TERM, min(len(w), LONGEST_TERM) + 1)}
    )
    scale = TERM_RATIO * len(toxic) / max(1, len(clean))
    near = [w for w, n in good_texts.items() if bad_texts[w] <= scale * n and automaton.edits(w) == 1]
    single = [w for w in near if good_texts[w] == 1]
    crowded = set()
    for term, stem in terms.items():
        alone = TermAutomaton({term: stem})
        if scale * sum(alone.edits(w) == 1 for w in single) > uses[term]:
            crowded.add(term)
    return frozenset(w for w in near if good_texts[w] > 1), frozenset(crowded)


def fit_weights(counts: np.ndarray, toxic: np.ndarray, rounds: int = 25) -> tuple[float, ...]:
    """Logistic regression with a small penalty for leaving the prior, by Newton's method."""
    x, weights = _features(counts), _PRIOR
    penalty = np.diag([0.01, 0.1, 0.1, 0.1, 0.1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - penalty @ (weights - _PRIOR)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return tuple(map(float, weights))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from at most ``FITTED_TEXTS`` labelled texts of each class, picked by a hash of their ids, then of their texts.

    ``labels`` has the ids and labels 0 and 1; other labels, and null ones,
    are ignored.  Without a toxic text the model knows no terms.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    size = F.when(F.col("label") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    # At most about twice FITTED_TEXTS ids, whatever the number of labels.
    picked = F.broadcast(known.where(place * size < FITTED_TEXTS))
    texts = docs.where(F.length(text_col) <= FITTED_LENGTH).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # A repeated id can bring any number of texts.
    found = texts.join(picked, "id").select("text", "label", F.xxhash64("id", "text").alias("place"))
    sample = first_of_each(found, "label", "place", FITTED_TEXTS).toPandas()
    toxic = sample["label"].to_numpy() == 1
    if not toxic.any():
        return ToxicityModel()
    texts = sample["text"][toxic].to_list(), sample["text"][~toxic].to_list()
    terms = learn_terms(*texts)
    near = learn_lookalikes(terms, *texts)
    counter = TermCounter(terms, *near)
    counts = np.array([counter.counts(text) for text in sample["text"]])
    return ToxicityModel(terms, fit_weights(counts, toxic), *near)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher where a text is likelier toxic.

    A null text scores like an empty one.  All columns are kept, but one
    named ``score`` is replaced.  Repeated rows stay repeated.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TermCounter(model.terms, model.lookalikes, model.crowded)
        for texts in batches:
            x = _features([counter.counts(text) for text in texts])
            yield pd.Series(1 / (1 + np.exp(-x @ np.array(model.weights))))

    return docs.withColumn("score", score(F.col(text_col)))
