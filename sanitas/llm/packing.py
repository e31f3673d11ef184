"""Packing pieces of documents into as few fixed-size sequences as possible.

Only the lengths matter for a packing, and there are at most ``capacity``
different ones.  The plan is therefore made from the number of pieces of each
length, a table whose size does not depend on the corpus, and every piece then
looks up its place by its rank among the pieces of its length.

The plan is made by bin completion.  Each sequence starts with the longest
piece left.  A branch-and-bound search lists the fillings of the rest that no
other filling dominates, starting from the best-fit one and leaving out
branches that cannot waste less than the best found.  The chosen filling is
repeated for as many sequences as the counts allow.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.session import checkpoint_root

# Branches searched for one filling before the best one found so far is kept.
SEARCH_STEPS = 20_000


def best_filling(room: int, counts: dict[int, int], lengths: list[int], steps: int = SEARCH_STEPS) -> dict[int, int]:
    """``{length: copies}`` of the available pieces that leave the least of ``room`` unused.

    ``lengths`` are the ascending lengths with a positive count.
    """
    reach = [0]
    for length in lengths:
        reach.append(reach[-1] + length * counts[length])
        if reach[-1] >= room:
            break
    best: dict[int, int] = {}
    best_sum, left = 0, steps

    def search(chosen: dict[int, int], total: int, at: int) -> None:
        nonlocal best, best_sum, left
        if total > best_sum:
            best, best_sum = chosen, total
        at = min(at, bisect.bisect_right(lengths, room - total) - 1)
        while at >= 0:
            # Waste bound: even all shorter pieces together would not beat the best filling.
            if at + 1 < len(reach) and total + reach[at + 1] <= best_sum:
                return
            length = lengths[at]
            # Most copies first: fewer are dominated unless shorter pieces fill the gap better.
            for copies in range(min(counts[length], (room - total) // length), 0, -1):
                left -= 1
                search({**chosen, length: copies}, total + length * copies, at - 1)
                if best_sum == room or left <= 0:
                    return
            at -= 1

    search({}, 0, len(lengths) - 1)
    return best


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first_rank, repeats, first_sequence, offset)`` that place every piece.

    Pieces of ``length`` with ranks from ``first_rank`` on go to ``repeats``
    consecutive sequences, each at ``offset``.
    """
    counts = {length: n for length, n in histogram.items() if n > 0}
    lengths = sorted(counts)
    taken: Counter = Counter()
    runs = []
    sequence = 0
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        others = lengths if counts[longest] else lengths[:-1]
        filling = Counter(best_filling(capacity - longest, counts, others))
        filling[longest] += 1
        counts[longest] += 1
        repeats = min(counts[length] // copies for length, copies in filling.items())
        offset = 0
        for length, copies in filling.items():
            for _ in range(copies):
                runs.append((length, taken[length], repeats, sequence, offset))
                taken[length] += repeats
                offset += length
            counts[length] -= copies * repeats
            if not counts[length]:
                del counts[length]
                lengths.remove(length)
        sequence += repeats
    return runs


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a packed sequence.

    Every row is placed once, repeated rows each on their own; sequences are
    filled from offset 0 without gaps.  Lengths must lie between 1 and
    ``capacity``.  All columns are kept; those named ``sequence_id`` or
    ``offset`` are replaced.  An empty table gives an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # The upper bits of the row number tell the stored partition.
    stored = (
        pieces.select(F.struct(*columns).alias("piece"), F.col(length_col).cast("int").alias("size"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("part", F.shiftright("row", 33))
    )
    tally = stored.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["size"]: r["n"] for r in tally.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    if any(size is None or not 1 <= size <= capacity for size in histogram):
        raise ValueError(f"every piece must have a length between 1 and {capacity}")
    runs = pd.DataFrame(plan_sequences(histogram, capacity), columns=["size", "rank", "repeats", "sequence", "offset"])
    plan = {size: [run[c].to_numpy("int64") for c in ("rank", "sequence", "offset")] for size, run in runs.groupby("size")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(size), 2), dtype="int64")
        for length, at in size.groupby(size).indices.items():
            first, sequence, offset = plan[length]
            ranks = rank.to_numpy()[at]
            run = np.searchsorted(first, ranks, side="right") - 1
            out[at, 0] = sequence[run] + ranks - first[run]
            out[at, 1] = offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tally.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("size", "part").orderBy("row")) - 1
    ranked = stored.withColumn("nth", nth).join(before, ["size", "part"])
    placed = ranked.select("piece", place("size", F.col("before") + F.col("nth")).alias("place"))
    return placed.select("piece.*", "place.*")
