"""Finding and repairing turns that break the structure of a conversation.

A sound conversation has an optional system turn, then user and assistant turns
that alternate and end with the assistant.  Turns are aligned to that pattern
by the cheapest edits.  Only one letter for each turn is needed for that, so
texts move once, when the edits are carried out, and are then read turn by turn.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# Longer conversations share the columns of an alignment that continue alike.
FOLDED_TURNS = 1_000

_NOT_BLANK = r"[^\x20\x09-\x0D]"
_ENDS_SENTENCE = r"[.!?][\x20\x09-\x0D]*\z"
# Letters of the turns of an alignment: the role's initial, "o" for any other role, in
# capitals if the text is cut off, or "x" if the turn has to go.
_LETTERS = np.array([*"suao", *"xxxx", *"xxxx", *"SUAO"])
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3


class Alignment:
    """Wagner-Fischer table of turns against one pattern of roles.

    ``rows[i]`` holds the least cost of turning the first i turns into the first
    j roles.  A shorter pattern begins like a longer one, so the last row tells
    the cost for every length at once.  Cells that cost more than ``bound``
    are left out, which keeps the table a band around its diagonal.

    With ``folded``, columns from which the pattern goes on alike are one, and
    the table has at most four of them.
    """

    def __init__(self, turns: str, system: bool, bound: int, folded: bool):
        self.turns, self.system, self.folded = turns, system, folded
        self.rows: list[dict[int, int]] = [self._insertions({0: 0}, bound)]
        for turn in turns:
            row: dict[int, int] = {}
            for at, cost in self.rows[-1].items():
                for _, step, to in self._edits(turn, at):
                    if cost + step <= bound and cost + step < row.get(to, bound + 1):
                        row[to] = cost + step
            self.rows.append(self._insertions(row, bound))
        ends = {at: cost for at, cost in self.rows[-1].items() if self._is_whole(at)}
        self.cost = min(ends.values(), default=None)
        self._ends = {at for at, cost in ends.items() if cost == self.cost}

    def _after(self, at: int) -> int:
        if not self.folded:
            return at + 1
        return at + 1 if at < 2 + self.system else at - 1

    def _role(self, at: int) -> str:
        return "s" if self.system and at == 0 else "ua"[(at - self.system) % 2]

    def _is_whole(self, at: int) -> bool:
        """Whether the pattern may end here: after whole pairs, one at least if there is a system turn."""
        return (at - self.system) % 2 == 0 and (at > 1 or not self.system)

    def _edits(self, turn: str, at: int) -> Iterator[tuple[str, int, int]]:
        """Edits that use up ``turn``, with their cost and the column they lead to."""
        yield DELETE, DELETE_COST, at
        cut_off = TRUNCATED_COST if turn.isupper() else 0
        role = self._role(at)
        if turn.lower() == role:
            yield KEEP, cut_off, self._after(at)
        elif turn != "x" and role != "s":
            yield REROLE, cut_off + REROLE_COST, self._after(at)

    def _insertions(self, row: dict[int, int], bound: int) -> dict[int, int]:
        for at in list(row):
            cost = row[at] + INSERT_COST
            while cost <= bound and self._role(at) != "s" and cost < row.get(self._after(at), bound + 1):
                at = self._after(at)
                row[at] = cost
                cost += INSERT_COST
        return row

    def audit(self) -> str:
        """The cheapest edits; of several, those whose initials come first in the alphabet."""
        used = [set() for _ in self.rows]
        used[-1] = self._reaching(len(self.turns), self._ends)
        for i in range(len(self.turns) - 1, -1, -1):
            row, below = self.rows[i], self.rows[i + 1]
            leading = {
                at for at, cost in row.items()
                if any(to in used[i + 1] and below[to] == cost + step for _, step, to in self._edits(self.turns[i], at))
            }
            used[i] = self._reaching(i, leading)
        edits, i, at = [], 0, 0
        while i < len(self.turns) or at not in self._ends:
            cost, moves = self.rows[i][at], []
            to = self._after(at)
            if self._role(at) != "s" and to in used[i] and self.rows[i][to] == cost + INSERT_COST:
                moves.append((INSERT, i, to))
            if i < len(self.turns):
                moves += [
                    (edit, i + 1, to) for edit, step, to in self._edits(self.turns[i], at)
                    if to in used[i + 1] and self.rows[i + 1][to] == cost + step
                ]
            edit, i, at = min(moves)
            edits.append(edit)
        return "".join(edits)

    def _reaching(self, i: int, cells: set[int]) -> set[int]:
        """``cells`` of row i and those from which insertions lead to them at the same final cost."""
        row, found, waiting = self.rows[i], set(cells), list(cells)
        while waiting:
            to = waiting.pop()
            for at in {to - 1, to + 1} & row.keys() - found:
                if self._role(at) != "s" and self._after(at) == to and row[to] == row[at] + INSERT_COST:
                    found.add(at)
                    waiting.append(at)
        return found


@lru_cache(maxsize=20_000)
def _short_repair(turns: str) -> tuple[int, str]:
    return _cheapest(turns, folded=False)


def _cheapest(turns: str, folded: bool) -> tuple[int, str]:
    # Dropping every turn out of order is one way to repair; none that costs more is of interest.
    kept: list[str] = []
    for turn in turns:
        if turn in ("su" if not kept else "a" if kept[-1] == "u" else "u"):
            kept.append(turn)
    while kept and kept[-1] != "a":
        kept.pop()
    bound = DELETE_COST * (len(turns) - len(kept))
    found = [Alignment(turns, system, bound, folded) for system in (False, True)]
    cost = min(a.cost for a in found if a.cost is not None)
    return cost, min(a.audit() for a in found if a.cost == cost)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for turns given by their letters."""
    return _short_repair(turns) if len(turns) <= FOLDED_TURNS else _cheapest(turns, folded=True)


def _ordered(rows: DataFrame, *first) -> DataFrame:
    """Rows with every conversation whole in one partition, its turns in order.

    Turns with the same number are ordered by role, then by the digest of their text.
    """
    order = [*first, F.col("turn").asc_nulls_first(), "role", "digest"]
    return rows.repartition("conversation").sortWithinPartitions("conversation", *order)


def _read(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    # A null id is a conversation of its own, told apart from all texts by the missing mark.
    conversation = F.coalesce(F.concat(F.lit("="), F.col(conv_col).cast("string")), F.lit(""))
    text = F.coalesce(text_col, F.lit(""))
    return turns.select(
        conversation.alias("conversation"), F.col(turn_col).try_cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"),
    )


def _with_id(rows: DataFrame, turns: DataFrame, conv_col: str) -> DataFrame:
    conv_id = F.when(F.col("conversation") != "", F.substr("conversation", F.lit(2)))
    others = [c for c in rows.columns if c != "conversation"]
    return rows.select(conv_id.cast(turns.schema[conv_col].dataType).alias(conv_col), *others)


def _review(read: DataFrame) -> DataFrame:
    seen = Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    # Faults of the text are found before rows move, so that only digests do.
    own = F.when(~F.col("text").rlike(_NOT_BLANK), BLANK).when(~F.col("text").rlike(_ENDS_SENTENCE), TRUNCATED).otherwise(0)
    initial = F.array_position(F.lit(["s", "u", "a"]), F.substr("role", F.lit(1), F.lit(1)))
    slim = read.select(
        "conversation", "turn", "role", "digest", own.alias("own"),
        F.when(initial > 0, initial - 1).otherwise(3).cast("int").alias("initial"),
    ).withColumn("nth", F.row_number().over(seen))
    fault = F.when((F.col("own") != BLANK) & (F.col("nth") > 1), DUPLICATE).otherwise(F.col("own"))
    coded = _ordered(slim.withColumn("code", F.col("initial") + 4 * fault)).select("conversation", "turn", "code")

    def reviewed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        name = None
        for batch in batches:
            names, turns, codes = batch["conversation"].to_numpy(), batch["turn"].to_numpy("float64"), batch["code"].to_numpy("u1")
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            found = []
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                if held and names[first] != name:
                    found.append(_judge(name, held))
                    held = []
                name = names[first]
                held.append((turns[first:last], codes[first:last]))
            yield pd.DataFrame(found, columns=_REVIEW)
        if held:
            yield pd.DataFrame([_judge(name, held)], columns=_REVIEW)

    return coded.mapInPandas(
        reviewed, "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )


_REVIEW = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _judge(name: str, held: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
    numbers, codes = (np.concatenate(parts) for parts in zip(*held))
    numbers = np.unique(numbers[~np.isnan(numbers)])
    gaps = int(numbers[-1] - numbers[0]) + 1 - len(numbers) if len(numbers) else 0
    faults, pairs = codes >> 2, (codes[:-1] & 3) * 4 + (codes[1:] & 3)
    # System to user, user to assistant, assistant to user.
    illegal = len(pairs) - np.isin(pairs, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1)).sum()
    cost, audit = cheapest_repair("".join(_LETTERS[codes]))
    return (name, gaps, *((faults == f).sum() for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit)


def review_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair its structure.

    Turns are ordered by number, null ones first; turns with the same number by
    role, then by a digest of their text.  Only a turn's first fault counts:
    ``blank`` (no visible character), ``duplicate`` (role and text as in an
    earlier turn) or ``truncated`` (no sentence end).  ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours whose roles may not follow each other.

    ``audit`` has the initial of each edit in order: keep, rerole to user or
    assistant, delete, and insert an empty turn.  Blank and duplicate turns are
    deleted.  ``cost`` is their price; keeping a truncated turn adds to it.

    Null roles and texts count as empty, a null id is a conversation of its own,
    and other columns are ignored.  An empty table gives an empty result.  One
    task holds a byte and a number for each turn of a conversation, and about
    200 bytes more of one with over ``FOLDED_TURNS`` while it is aligned.
    """
    return _with_id(_review(_read(turns, conv_col, turn_col, role_col, text_col)), turns, conv_col)


def _edited(turns: DataFrame, columns: tuple[str, str, str, str], function: Callable, result: str) -> DataFrame:
    """Reviews of all conversations and their edited turns, handed to ``function`` in order."""
    read = _read(turns, *columns)
    review = _review(read).select(
        "conversation", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
        F.lit("").alias("digest"), F.struct(*_REVIEW[1:]).alias("review"),
    )
    rows = read.withColumn("review", F.lit(None).cast(review.schema["review"].dataType)).unionByName(review)
    # The review comes before the turns it is about.
    together = _ordered(rows, F.col("review").isNull()).select("conversation", "role", "text", F.to_json("review").alias("review"))
    return _with_id(together.mapInPandas(function, f"conversation string, {result}"), turns, columns[0])


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str | None, str, str, str]]:
    """``(conversation, review, edit, role, text)``: the review opens a conversation, then each edit follows."""
    name, audit, at, before = None, "", 0, ""

    def inserted() -> Iterator[tuple[str, None, str, str, str]]:
        nonlocal at, before
        while at < len(audit) and audit[at] == INSERT:
            before = "assistant" if before.startswith("u") else "user"
            at += 1
            yield name, None, INSERT, before, ""

    for batch in batches:
        for conversation, role, text, review in zip(*(batch[c] for c in ("conversation", "role", "text", "review"))):
            if review is not None:
                yield from inserted()
                name, audit, at, before = conversation, json.loads(review)["audit"], 0, ""
                yield name, review, "", "", ""
                continue
            yield from inserted()
            edit = audit[at]
            at += 1
            if edit == REROLE:
                role = "assistant" if before.startswith("u") else "user"
            if edit != DELETE:
                before = role
            yield name, None, edit, role, text
    yield from inserted()


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conv_id, place, edit, role, text)``: the turns of every conversation after its cheapest repair.

    ``place`` counts the remaining turns from 0, and ``edit`` tells how each came
    about.  Rows are judged as in ``review_conversations``.
    """

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, place, size = [], 0, 0
        for name, review, edit, role, text in _walk(batches):
            if review is not None:
                place = 0
            elif edit != DELETE:
                rows.append((name, place, edit, role, text))
                place += 1
                size += len(text) + 100
                if size > 1 << 24:
                    yield pd.DataFrame(rows, columns=["conversation", "place", "edit", "role", "text"])
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=["conversation", "place", "edit", "role", "text"])

    columns = (conv_col, turn_col, role_col, text_col)
    return _edited(turns, columns, repaired, "place long, edit string, role string, text string")


def digest_repairs(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The columns of ``review_conversations`` and ``repaired_sha256``.

    The digest is over ``role:text`` of the repaired turns, joined by line feeds;
    it tells whether two repairs agree without keeping their texts.
    """

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, digest, first = [], None, True
        for name, review, edit, role, text in _walk(batches):
            if review is not None:
                if digest is not None:
                    rows[-1]["repaired_sha256"] = digest.hexdigest()
                if len(rows) >= 10_000:
                    yield pd.DataFrame(rows)
                    rows = []
                rows.append({"conversation": name, **json.loads(review)})
                digest, first = hashlib.sha256(), True
            elif edit != DELETE:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode(errors="surrogatepass"))
                first = False
        if rows:
            rows[-1]["repaired_sha256"] = digest.hexdigest()
            yield pd.DataFrame(rows)

    figures = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _edited(turns, (conv_col, turn_col, role_col, text_col), digested, f"{figures}, repaired_sha256 string")
