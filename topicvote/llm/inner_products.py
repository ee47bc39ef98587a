"""Exact search for the largest inner products, over vectors grouped by length.

An inner product is at most the product of both lengths.  So vectors lie in
buckets of like length, and a query that knows ``k`` good products already only
visits buckets whose longest vector could still beat them.  There, the product
to beat becomes a local threshold for the cosine.  If it is high, a match must
be close to the query in every single coordinate, and the sorted values of a
few coordinates leave few candidates.  If it is low, only a candidate's length
can rule it out.  What remains is multiplied out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicvote.llm.tables import keep

#: Lengths within a bucket differ by this factor at most.
SPREAD = 1.1
#: Bytes of vectors that give first thresholds, of a bucket's candidates, and of queries that meet them at once.
FIRST_BYTES, CANDIDATE_BYTES, QUERY_BYTES = 2 << 20, 32 << 20, 32 << 20
#: Local cosine from which coordinates are worth looking at, how many of them, and the share they may leave.
COORDINATES_FROM, COORDINATES, COORDINATES_LEAVE = 0.9, 4, 1 / 16
#: Products of shorter vectors fit 64 bits.
LONGEST = 3.0e9
#: The score to beat as long as a query has fewer than ``k`` products.
NOTHING_YET = -(1 << 63)
#: Rounding of lengths and cosines never rules out a match.
SLACK = 1e-9


class Bucket:
    """Vectors of like length, longest first, and smaller ids first among equals."""

    def __init__(self, vectors, lengths, ids, rows):
        import numpy as np

        order = np.lexsort((rows, ids, -lengths))
        self.vectors, self.lengths, self.ids, self.rows = (a[order] for a in (vectors, lengths, ids, rows))
        self._sorted = {}

    def _by_coordinate(self, c: int):
        import numpy as np

        if c not in self._sorted:
            values = self.vectors[:, c] / np.maximum(self.lengths, 1)
            order = np.argsort(values)
            self._sorted[c] = order, values[order], values
        return self._sorted[c]

    def _near(self, query, length: float, cosine: float):
        """Positions that may be within ``cosine`` of a query, or None if its coordinates leave too many."""
        import numpy as np

        angle = math.acos(min(1.0, cosine))
        ranges = []
        for c in np.argsort(-np.abs(query))[:COORDINATES]:
            own = math.acos(max(-1.0, min(1.0, query[c] / length)))
            low, high = math.cos(min(math.pi, own + angle)) - SLACK, math.cos(max(0.0, own - angle)) + SLACK
            order, values, _ = self._by_coordinate(int(c))
            start, end = np.searchsorted(values, (low, high))
            ranges.append((end - start, start, int(c), low, high))
        count, start, first, _, _ = min(ranges)
        if count > COORDINATES_LEAVE * len(self.ids):
            return None
        found = self._by_coordinate(first)[0][start:start + count]
        for _, _, c, low, high in ranges:
            values = self._by_coordinate(c)[2][found]
            found = found[(values >= low) & (values <= high)]
        return found

    def best(self, vectors, lengths, rows, beat, k: int):
        """The ``k`` largest products of each query, as (query, position, score); those below ``beat`` may be missing.

        A row is no match of its own.  Of equal scores the smaller ids count.
        """
        import numpy as np

        whole = vectors.shape[1] * max(1, np.abs(vectors).max(initial=0)) * max(1, np.abs(self.vectors).max(initial=0))
        kind = "f8" if float(whole) < 2 ** 53 else "i8"    # floating point is exact up to there
        queries, held = vectors.astype(kind), self.vectors.astype(kind)
        beat, last = beat.copy(), np.full(len(beat), np.iinfo("i8").max)
        top = [np.zeros(0, "i8")] * 3

        def add(query, position, score):
            nonlocal top
            score = score.astype("i8")
            wanted = (rows[query] != self.rows[position]) & (
                (score > beat[query]) | (score == beat[query]) & (self.ids[position] <= last[query]))
            query, position, score = (np.concatenate([a, b[wanted]]) for a, b in zip(top, (query, position, score)))
            order = np.lexsort((self.rows[position], self.ids[position], -score, query))
            query, position, score = query[order], position[order], score[order]
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            rank = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
            full = rank == k - 1
            beat[query[full]], last[query[full]] = score[full], self.ids[position[full]]
            top = [a[rank < k] for a in (query, position, score)]

        longest = self.lengths[0] if len(self.lengths) else 0
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.nan_to_num(beat / lengths, posinf=0.0) * (1 - SLACK)  # length that a match has at least
            local = needed / longest if longest else np.zeros(len(needed))
        plain = []
        for i in np.flatnonzero(local <= 1).tolist():
            found = self._near(queries[i], lengths[i], local[i]) if local[i] >= COORDINATES_FROM else None
            if found is None:
                plain.append(i)
            elif len(found):
                add(np.full(len(found), i), found, held[found] @ queries[i])
        plain = np.array(plain, "i8")[np.argsort(needed[plain], kind="stable")] if plain else []
        for at in range(0, len(plain), 256):
            tile = plain[at:at + 256]
            reach = int(np.searchsorted(-self.lengths, -needed[tile].min(), side="right"))
            for start in range(0, reach, 4096):
                scores = queries[tile] @ held[start:min(reach, start + 4096)].T
                query, position = np.nonzero(scores >= beat[tile, None])
                if len(query):
                    add(tile[query], position + start, scores[query, position])
        return top


def _arrays(table, width: int):
    """Vectors, lengths, ids (null ones last) and row numbers of an Arrow table."""
    import numpy as np

    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ids = table.column("id").fill_null(np.iinfo("i8").max).to_numpy()
    return (flat.reshape(table.num_rows, width), table.column("length").to_numpy(), ids, table.column("row").to_numpy())


def largest_products(vectors: DataFrame, chosen: Column, k: int, id_col: str = "vec_id",
                     vector_col: str = "vector") -> DataFrame:
    """For each row that ``chosen`` picks, the ``k`` other rows with the largest inner product.

    ``vector_col`` holds whole numbers.  The result has ``query_id``, ``rank``
    from 1, ``id_col`` and ``score``; equal scores rank by the smaller id, null
    ids last.  With fewer than ``k`` others, all are returned.  Rows are told
    apart even if they repeat.  Null vectors, vectors with a null entry or fewer
    entries than the widest, and those so long that products could pass 64 bits
    take no part.  An empty table gives no rows.
    """
    import numpy as np

    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(chosen, F.lit(False)).alias("chosen"),
                          F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where(~F.exists("vector", lambda v: v.isNull())).withColumn("length", F.sqrt(squares))
    rows = keep(rows.where(F.col("length") < LONGEST).select(
        "*", F.size("vector").alias("width"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.floor(F.log("length") / math.log(SPREAD)), F.lit(-1)).cast("int").alias("class")), "vectors")
    width = rows.agg(F.max("width")).first()[0] or 0
    rows = rows.where(F.col("width") == width)

    # The longest vectors, a bounded number of them, give every query a first score to beat.
    first = rows.orderBy(F.desc("length"), "row").limit(max(k + 1, FIRST_BYTES // (8 * max(1, width)))).toArrow()
    first = spark.sparkContext.broadcast(_arrays(first, width))

    def begun(batches):
        import pyarrow as pa

        bucket = Bucket(*first.value)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            vectors, lengths, _, numbers = _arrays(table, width)
            beat = np.full(len(numbers), NOTHING_YET)
            query, _, score = bucket.best(vectors, lengths, numbers, beat, k)
            full = np.bincount(query, minlength=len(numbers)) == k
            beat[full] = score[np.searchsorted(query, np.flatnonzero(full), side="right") - 1]
            yield from table.append_column("beat", pa.array(beat)).to_batches()

    queries = keep(rows.where("chosen").select("id", "vector", "length", "row")
                   .mapInArrow(begun, "id long, vector array<long>, length double, row long, beat long"), "queries")
    needed = F.when(F.col("length") > 0, F.col("beat") / F.col("length")).otherwise(0.0)
    asked = queries.agg(F.count("*").alias("n"), F.min(needed).alias("least")).first()
    blocks = max(1, -(-asked["n"] * width * 8 // QUERY_BYTES))
    # One row per class of length, of which 64 bits allow a few hundred.
    classes = rows.groupBy("class").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()
    classes = [c for c in classes if asked["n"] and c["longest"] * (1 + SLACK) >= asked["least"]]
    total = sum(c["n"] for c in classes)
    most = max(1024, min(CANDIDATE_BYTES // (8 * max(1, width)), total // (2 * spark.sparkContext.defaultParallelism)))
    buckets = F.array(*(F.struct(F.lit(c["class"]).alias("class"), F.lit(c["longest"]).alias("longest"),
                                 F.lit(-(-c["n"] // most)).alias("parts")) for c in classes))
    if not classes:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")

    asking = (queries.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
              .withColumn("bucket", F.explode(F.filter(buckets, lambda b: F.col("length") * b["longest"] * (1 + SLACK)
                                                       >= F.col("beat"))))
              .select("id", "vector", "length", "row", "beat", "block", "bucket.class",
                      F.explode(F.sequence(F.lit(0), F.col("bucket.parts").cast("int") - 1)).alias("part")))
    parts = F.element_at(F.map_from_entries(F.transform(buckets, lambda b: F.struct(b["class"], b["parts"]))), F.col("class"))
    held = (rows.where(F.col("class").isin([c["class"] for c in classes]))
            .select("id", "vector", "length", "row", "class", F.pmod(F.xxhash64("row"), parts).cast("int").alias("part"),
                    F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))

    def matched(asking, held):
        import pyarrow as pa

        bucket = Bucket(*_arrays(held, width))
        vectors, lengths, ids, numbers = _arrays(asking, width)
        query, position, score = bucket.best(vectors, lengths, numbers, asking.column("beat").to_numpy(), k)
        return pa.table({"query_row": numbers[query], "query_id": ids[query], "id": bucket.ids[position],
                         "row": bucket.rows[position], "score": score})

    keys = ("class", "part", "block")
    found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        matched, "query_row long, query_id long, id long, row long, score long")
    place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row"))
    nothing = F.lit(int(np.iinfo("i8").max))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", F.nullif("id", nothing).alias(id_col), "score"))
