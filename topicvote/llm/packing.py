"""Packing documents into training sequences of a fixed length.

Sum-of-squares packing: with ``N(g)`` open sequences that have room for ``g``
more tokens, a piece goes where the sum of ``N(g)`` squared becomes smallest.
That keeps the open gaps varied, so later pieces find one that fits exactly.
Pieces come in a fixed random order, but the short ones last, from the longest
to the shortest: they fill what is left open.  Where lengths are spread so that
few combinations fit, placing all from the longest to the shortest does better,
so each group tries both and keeps the order that needs fewer sequences.

The choice needs lengths only.  Pieces are dealt at random into groups of about
``GROUP_PIECES``, each packed by one task; a group wastes at most a few
sequences, whatever the size of the collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces packed together; about 10 MB in one task.
GROUP_PIECES = 100_000

#: Pieces shorter than this share of a sequence are placed last.
SHORT_SHARE = 0.1

PLACED = "sequence_id long, offset long"


def cut(docs: DataFrame, ids: Column, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: ``docs``' columns, ``piece``,
    ``start``, ``length`` and ``ids`` (32-bit integers as binary).

    Only documents longer than ``capacity`` are cut.  A document without ids
    has no piece.
    """
    n = F.floor((F.length("ids") - 1) / (4 * capacity)).cast("int")
    numbers = F.when(F.length("ids") > 0, F.sequence(F.lit(0), n))
    # The outer form keeps the optimizer from testing, and so encoding, every text twice.
    cut_up = docs.withColumn("ids", ids).withColumn("piece", F.explode_outer(numbers)).where("piece is not null")
    return (cut_up.withColumn("start", F.col("piece").cast("long") * capacity)
            .withColumn("ids", F.substring("ids", F.col("piece") * 4 * capacity + 1, F.lit(4 * capacity)))
            .withColumn("length", (F.length("ids") / 4).cast("long")))


def place(lengths, capacity: int):
    """Sequence number and offset of each length, placed in the given order."""
    import numpy as np

    gaps = np.zeros(capacity + 1, dtype=np.int64)   # open sequences by room left; [0] stays 0
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        rest = capacity - length
        # Taking gap g and leaving g - length changes the sum by 2 (N(g - length) - N(g) + 1);
        # a sequence that becomes full leaves no gap and saves more.
        left = gaps[:rest + 1]
        change = 2 * (left - gaps[length:]) + 2
        change[0] -= 1
        change[gaps[length:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if gaps[best + length] and (best == 0 or change[best] <= 2 * gaps[rest] + 1):
            chosen = open_by_gap[best + length].pop()
            gaps[best + length] -= 1
            offset[i] = capacity - best - length
        else:
            chosen, best, n_sequences = n_sequences, rest, n_sequences + 1
            offset[i] = 0
        sequence[i] = chosen
        if best:
            open_by_gap[best].append(chosen)
            gaps[best] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, order: list[str], n_pieces: int | None = None) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns should
    be few and small, and none may be called ``packing_group``.  ``order`` names
    columns that settle ties between equal lengths.  Sequences are filled from
    offset 0 without gaps; sequence ids are unique but not consecutive.
    """
    count = pieces.count() if n_pieces is None else n_pieces
    groups = max(1, -(-count // GROUP_PIECES))
    grouped = (pieces.withColumn("packing_order", F.xxhash64("length", *order))
               .withColumn("packing_group", F.pmod(F.hash("packing_order"), F.lit(groups))))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def packed(table):
        import numpy as np
        import pyarrow as pa

        length = table.column("length").to_numpy()
        tie, short = table.column("packing_order").to_numpy(), length < SHORT_SHARE * capacity
        orders = [np.lexsort((tie, np.where(short, capacity - length, 0))), np.lexsort((tie, capacity - length))]
        (sequence, offset), order = min(((place(length[o], capacity), o) for o in orders),
                                        key=lambda placed: placed[0][0].max())
        table, group = table.take(order), table.column("packing_group")[0].as_py()
        return (table.drop_columns(["packing_group", "packing_order"])
                .append_column("sequence_id", pa.array(sequence + (group << 32)))
                .append_column("offset", pa.array(offset)))

    return grouped.groupBy("packing_group").applyInArrow(packed, f"{schema}, {PLACED}")


def with_ids(placed: DataFrame, pieces: DataFrame, key: list[str]) -> DataFrame:
    """``placed`` with the ``ids`` of each piece; ``key`` tells pieces apart.

    Sorted by ``offset``, the ids of one ``sequence_id`` are a training sequence.
    """
    return placed.join(pieces.select(*key, "ids"), key)
