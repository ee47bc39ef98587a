"""Near-duplicate groups by SimHash.

A document's 64-bit fingerprint has a bit set if more than half of its
shingles' hashes have it.  Fingerprints that differ in few bits belong
together, and so does whatever they are linked to in turn.

Two fingerprints at most ``radius`` bits apart agree in all but ``radius`` of
any blocks of bits, so each combination of the other blocks is a key under
which candidates meet.  Under a key, fingerprints are compared bit-sliced: one
machine word holds the same bit of 64 fingerprints, carry-save counters add up
their differences from one fingerprint at once, and a group of words is
abandoned as soon as all its distances exceed the radius.  A key yields links
that connect what is near, never all pairs.  Where very many fingerprints share
a key, they are cut into blocks, and each two blocks are compared in a task of
their own.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicvote.llm.tables import keep

#: Fingerprints that would meet under a key if they were random, at most; a
#: larger collection gets more and longer keys.
KEY_ROWS = 1024
#: Rows of many keys that one task call handles, and fingerprints compared all at once.
TASK_ROWS, TOGETHER = 20_000, 8192
#: Tasks for pairs of blocks, at most; more pairs share tasks, one after the other.
PAIR_TASKS = 10_000
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a whole text's word shingles, repeats included; 0 without words."""
    import numpy as np
    import xxhash

    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in spans), "<u8", count)
    totals = np.zeros(64, "i8")
    for at in range(0, count, 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype="i8")
    return int(np.packbits(2 * totals > count, bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, shingle: int) -> Column:
    """``fingerprint`` as a column of signed 64-bit integers."""
    @F.arrow_udf("long")
    def hashed(texts):
        import numpy as np
        import pyarrow as pa

        found = [fingerprint(t, shingle) for t in texts.to_pylist()]
        return pa.array(np.array(found, "u8").view("i8"), pa.int64())

    # Marked nondeterministic so that a filter on the result cannot move below it and run it twice.
    return hashed.asNondeterministic()(text)


class BitPlanes:
    """Fingerprints stored by bit: word ``w`` of plane ``b`` holds bit ``b`` of 64 of them."""

    #: Machine words, and fingerprints held against them, that are compared or abandoned together.
    WORDS, QUERIES = 64, 128

    def __init__(self, values):
        import numpy as np

        self.n = len(values)
        padded = np.zeros(-(-self.n // 64) * 64, "u8")
        padded[:self.n] = values
        bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        self.planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("u8")
        self._valid = np.packbits(np.arange(len(padded)) < self.n, bitorder="little").view("u8")

    def near(self, values, radius: int):
        """For each value a row of bits: which fingerprints are at most ``radius`` (under 8) bits away."""
        import numpy as np

        out = np.zeros((len(values), self.planes.shape[1]), "u8")
        masks = -(values >> np.arange(64, dtype="u8")[:, None] & np.uint64(1))   # all bits set, or none
        for q in range(0, len(values), self.QUERIES):
            for w in range(0, self.planes.shape[1], self.WORDS):
                block = (slice(q, q + self.QUERIES), slice(w, w + self.WORDS))
                out[block] = _near(self.planes[:, block[1]], masks[:, block[0], None], radius) & self._valid[block[1]]
        return out


def _near(planes, masks, radius: int):
    """Where carry-save counters of differing bits stay within ``radius``; none if a block is abandoned."""
    import numpy as np

    ones, twos, fours, far = (np.zeros((masks.shape[1], planes.shape[1]), "u8") for _ in range(4))
    for bit in range(0, 64, 2):
        a, b = planes[bit] ^ masks[bit], planes[bit + 1] ^ masks[bit + 1]
        either = a ^ b
        carry = a & b | ones & either                 # three bits in, their sum and carry out
        ones ^= either
        carry, twos = twos & carry, twos ^ carry
        carry, fours = fours & carry, fours ^ carry
        far |= carry                                    # eight or more
        if bit % 16 == 14:
            above = far.copy()
            for count in range(radius + 1, 8):
                above |= (ones if count & 1 else ~ones) & (twos if count & 2 else ~twos) & \
                    (fours if count & 4 else ~fours)
            if above.min() == np.uint64(0xFFFFFFFFFFFFFFFF):
                break
    return ~above


def _positions(bits):
    """The positions of set bits in a row of words."""
    import numpy as np

    return np.flatnonzero(np.unpackbits(bits.view("u1"), bitorder="little"))


def connect(values, radius: int):
    """For each distinct fingerprint, a position it is connected with; one for all that are connected.

    Up to ``TOGETHER`` fingerprints are compared at once.  More of them, such as
    a great many near copies under one key, are searched outward from one to the
    next, and those reached are not compared again.
    """
    import numpy as np

    root = np.arange(len(values))
    if len(values) <= TOGETHER:
        near = BitPlanes(values).near(values, radius)
        near[root, root // 64] &= ~(np.uint64(1) << (root % 64).astype("u8"))
        linked, done = np.flatnonzero(near.any(axis=1)), np.zeros(len(values), bool)
        for start in linked:
            edge = np.array([start]) if not done[start] else []
            while len(edge):
                done[edge], root[edge] = True, start
                edge = _positions(np.bitwise_or.reduce(near[edge], axis=0))
                edge = edge[~done[edge]]
        return root
    left = np.arange(len(values))
    while len(left):
        edge, left = left[:1], left[1:]
        start = edge[0]
        while len(edge) and len(left):
            planes, reached = BitPlanes(values[left]), np.zeros(len(left), bool)
            for at in range(0, len(edge), BitPlanes.QUERIES):
                near = planes.near(values[edge[at:at + BitPlanes.QUERIES]], radius)
                reached[_positions(np.bitwise_or.reduce(near, axis=0))] = True
            edge, left = left[reached], left[~reached]
            root[edge] = start
    return root


def _keys(value: Column, count: int, radius: int) -> Column:
    """All keys of a fingerprint; more and longer ones for larger collections."""
    blocks = radius + 1
    while blocks < radius + 4 and count >> (64 * (blocks - radius) // blocks) > KEY_ROWS:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for held in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in held)
        keys.append(value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
    return F.array(*keys)


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints (column ``value``, distinct) that connect all near ones."""
    if not 0 <= radius < 8:
        raise ValueError("the radius must be from 0 to 7 bits")
    count = distinct.count()
    keys = _keys(F.col("value"), count, radius)
    calls = max(1, count * 5 // TASK_ROWS)
    keyed = (distinct.select("value", F.posexplode(keys).alias("k", "bits"))
             .withColumn("call", F.pmod(F.xxhash64("k", "bits"), F.lit(calls))))

    def linked(table):
        import numpy as np
        import pyarrow as pa

        k, bits, values = (table.column(c).to_numpy() for c in ("k", "bits", "value"))
        order = np.lexsort((values, bits, k))
        k, bits, values = k[order], bits[order], values[order]
        starts = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (bits[1:] != bits[:-1])]))
        a, b = [], []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(values)]):
            if end - start > 1:
                same = values[start:end]
                root = connect(same.view("u8"), radius)
                apart = np.flatnonzero(root != np.arange(len(root)))
                a.append(same[root[apart]])
                b.append(same[apart])
        return pa.table({"a": np.concatenate([np.zeros(0, "i8"), *a]), "b": np.concatenate([np.zeros(0, "i8"), *b])})

    hot = _hot_keys(keyed, 64 * calls)
    pairs = hot.agg(F.sum(F.expr("blocks * (blocks - 1) div 2"))).first()[0]
    if not pairs:
        return keyed.groupBy("call").applyInArrow(linked, "a long, b long")
    few = keyed.join(hot, ["k", "bits"], "left_anti").groupBy("call").applyInArrow(linked, "a long, b long")
    # Each fingerprint meets every other block of its key once, and its own block each time.
    block = F.pmod(F.xxhash64("value"), F.col("blocks"))
    many = (keyed.join(hot, ["k", "bits"]).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("block <> other")
            .withColumn("call", F.xxhash64("k", "bits", F.least("block", "other"), F.greatest("block", "other")))
            .select("k", "bits", "value", "call").repartition(int(min(pairs, PAIR_TASKS)), "call"))
    return few.unionByName(many.groupBy("call").applyInArrow(linked, "a long, b long"))


def _hot_keys(keyed: DataFrame, slots: int) -> DataFrame:
    """Keys ``k``, ``bits`` of more than ``TOGETHER`` fingerprints, and the ``blocks`` to cut these into.

    Rows are counted by slots of many keys first, which needs no shuffle of the
    keys; only slots that are full enough are counted key by key.
    """
    keyed = keyed.withColumn("slot", F.pmod(F.xxhash64("k", "bits"), F.lit(slots)))
    full = keyed.groupBy("slot").count().where(F.col("count") > TOGETHER).select("slot")
    counts = keyed.join(full, "slot", "left_semi").groupBy("k", "bits").count().where(F.col("count") > TOGETHER)
    return keep(counts.select("k", "bits", F.ceil(F.col("count") * 2 / TOGETHER).alias("blocks")), "hot-keys")


def components(edges: DataFrame) -> DataFrame:
    """The smallest ``value`` that each linked value is connected with, as ``value`` and ``root``.

    Alternates large-star and small-star steps: every value links its larger
    neighbours, then its smaller ones, to the smallest it knows.  Trees become
    stars in a number of steps that grows with the logarithm of their size.
    """
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        edges = keep(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("value"), F.col("b").alias("root"))


def _classes(hashed: DataFrame, radius: int) -> DataFrame:
    """``value`` and ``component_id``, the smallest ``id`` it is connected with, of each distinct fingerprint."""
    distinct = keep(hashed.groupBy("value").agg(F.min("id").alias("first")), "simhash-distinct")
    roots = components(links(distinct.select("value"), radius))
    named = distinct.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    return named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(
        "value", "root", "component_id")


def groups(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (signed 64 bits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that is reachable over fingerprints at
    most ``radius`` bits apart.  Null and empty texts have fingerprint 0, which
    links like any other; repeated rows stay; a null id joins its group and is
    never its smallest unless the group has no other.
    """
    hashed = keep(docs.select(F.col(id_col).alias("id"), fingerprints(text_col, shingle).alias("value")), "simhash")
    return hashed.join(_classes(hashed, radius), "value").select(
        F.col("id").alias(id_col), F.col("value").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, of repeated rows any one."""
    hashed = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"),
                         fingerprints(text_col, shingle).alias("value"))
    narrow = keep(hashed.select("id", "value"), "simhash")
    chosen = (narrow.join(_classes(narrow, radius), "value").groupBy("root")
              .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "value")).alias("first"))
              .select(F.coalesce("first.id", F.lit(0)).alias("id"), "first.no_id", "first.value"))
    # Texts are hashed again rather than copied; rows that agree in id and fingerprint are repeats.
    keys = ["id", "no_id", "value"]
    found = (hashed.withColumn("no_id", F.col("id").isNull()).withColumn("id", F.coalesce("id", F.lit(0)))
             .join(chosen, keys, "left_semi"))
    return (found.withColumn("repeat", F.row_number().over(Window.partitionBy(*keys).orderBy("value")))
            .where("repeat = 1").select("document.*"))
