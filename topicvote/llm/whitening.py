"""Whitening: the principal components of vectors, each scaled to variance one.

The components come from Chebyshev-filtered subspace iteration.  A block of
directions Q is multiplied by the covariance, which is never formed: each
multiplication is one pass over the vectors, X'(XQ) with centred X, summed over
all tasks.  A polynomial of such passes damps the variances below those wanted;
the block is then made orthogonal, and its best directions are read off the
small matrix Q'VQ.  This repeats until the residual of every wanted direction
is at rounding level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicvote.llm.tables import keep

#: Largest residual, as a share of the largest variance, and the variance from which a component exists.
RESIDUAL, SMALLEST = 1e-13, 1e-10
#: Passes of one polynomial at most, and how much it may favour the first direction over unwanted ones.
PASSES, GROWTH = 12, 1e9
BLOCKS = "ids array<long>, vectors binary"


@dataclass
class Centred:
    """Vectors in blocks of rows, stored as whole numbers next to their mean."""

    blocks: DataFrame
    n: int
    width: int
    near: list[int]      #: the whole part of each mean
    rest: list[int]      #: what the sum exceeds n times that by

    @classmethod
    def of(cls, vectors: DataFrame, id_col: str, vector_col: str) -> Centred:
        import numpy as np

        rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        rows = rows.where(~F.exists("vector", lambda v: v.isNull()))
        width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        rows = rows.where(F.size("vector") == width)
        sums = ", ".join(f"sum(CAST(vector[{i}] AS DECIMAL(20,0)))" for i in range(width))
        total = rows.agg(F.count("*").alias("n"), F.expr(f"array({sums})").alias("sums")).first()
        n, sums = total["n"], [int(s or 0) for s in total["sums"]]
        near = [s // max(1, n) for s in sums]

        def packed(batches):
            import pyarrow as pa

            for batch in batches:
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                away = flat.reshape(batch.num_rows, width) - np.array(near, "i8")
                if np.abs(away).max(initial=0) < 1 << 31:
                    away = away.astype("i4")
                yield pa.RecordBatch.from_pydict({"ids": [batch.column("id").to_pylist()], "vectors": [away.tobytes()]},
                                                 pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary())]))

        return cls(keep(rows.mapInArrow(packed, BLOCKS), "centred"), n, width, near,
                   [s - n * m for s, m in zip(sums, near)])

    def arrays(self, batches):
        """Ids, whole numbers and centred vectors of every block."""
        import numpy as np

        for batch in batches:
            for ids, raw in zip(batch.column("ids").to_pylist(), batch.column("vectors").to_pylist()):
                whole = np.frombuffer(raw, f"i{len(raw) // (len(ids) * self.width)}") if raw else np.zeros(0, "i4")
                whole = whole.reshape(len(ids), self.width)
                yield ids, whole, whole - np.array([r / self.n for r in self.rest])

    def average(self, product, columns: int):
        """The mean over all rows of a matrix that ``product`` sums over one block: one pass."""
        import numpy as np

        apart = Centred(None, self.n, self.width, self.near, self.rest)   # tasks need no DataFrame

        def summed(batches):
            import pyarrow as pa

            total = sum((product(centred) for _, _, centred in apart.arrays(batches)), np.zeros(columns))
            if total.ndim == 2:
                yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype="i4"), "row": list(total)})

        sums = ", ".join(f"sum(row[{j}])" for j in range(columns))
        rows = (self.blocks.mapInArrow(summed, "i int, row array<double>").groupBy("i")
                .agg(F.expr(f"array({sums})").alias("row")).orderBy("i").collect())
        return np.array([r["row"] for r in rows]) / self.n


def principal(data: Centred, components: int, seed: int = 7):
    """Unit directions (columns) and variances of the ``components`` largest, falling."""
    import numpy as np

    def covariance(q):
        return data.average(lambda x: x.T @ (x @ q), q.shape[1])

    rng, wanted = np.random.default_rng(seed), min(components, data.width)
    size, lowest, before = min(data.width, wanted + wanted // 2 + 2), math.inf, math.inf
    block = rng.normal(size=(data.width, size))
    while True:
        q = np.linalg.qr(block)[0]
        image = covariance(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residuals = np.linalg.norm(image - q * values, axis=0)
        worst = residuals[:wanted].max()
        if worst <= RESIDUAL * values[0]:
            return q[:, :wanted], values[:wanted]
        if worst > before / 10 and size < data.width:
            # Equal variances on both sides of the block's edge: take more of them in.
            size = min(data.width, size + size // 2)
        elif worst > before / 2 and size == data.width:
            return q[:, :wanted], values[:wanted]     # the block is everything: this is rounding
        before = worst
        lowest = min(lowest, max(0.0, values[-1] - residuals[-1]))
        middle, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-12 * values[0])
        growth = math.acosh(max(1.0 + 1e-9, (values[0] - middle) / half))
        passes = max(2, min(PASSES, int(math.log(GROWTH) / growth)))
        last, block = q, (image - middle * q) / half
        for _ in range(passes - 1):
            last, block = block, 2 * (covariance(block) - middle * block) / half - last
        block = block / np.linalg.norm(block, axis=0)
        if size > block.shape[1]:
            block = np.hstack([block, rng.normal(size=(data.width, size - block.shape[1]))])


def whiten(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``id_col`` and the whitened vector of every row, with figures of the fit.

    ``vector_col`` holds whole numbers.  ``whitened`` has up to ``components``
    entries: the centred vector's parts along the directions of largest
    variance, each over its standard deviation.  ``explained`` are the
    directions' shares of the total variance, ``n`` the rows of the fit, and
    ``deviation`` is the exact sum of squares of n times the vector less the sum
    of all (null if it passes 64 bits).  ``identity_error`` is the largest entry
    by which the result's covariance differs from the identity.

    Repeated rows and null ids count like any other.  Null vectors, and those
    with a null entry or fewer entries than the widest, take no part.
    Directions without variance are left out, so equal vectors get an empty
    result.  An empty table gives no rows.
    """
    import numpy as np

    data = Centred.of(vectors, id_col, vector_col)
    schema = (f"{id_col} long, n long, deviation long, whitened array<double>, explained array<double>, "
              "identity_error double")
    if data.n == 0 or data.width == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    directions, variances = principal(data, components)
    some = variances > SMALLEST * variances[0]
    directions, variances = directions[:, some], variances[some]
    scaled, error = directions / np.sqrt(variances), 0.0
    total = float(data.average(lambda x: np.square(x).sum(keepdims=True), 1)[0, 0])
    if len(variances):
        found = data.average(lambda x: (x @ scaled).T @ (x @ scaled), len(variances))
        error = float(np.abs(found - np.eye(len(variances))).max())
    explained = (variances / (total or 1.0)).tolist()
    n, rest, apart = data.n, data.rest, Centred(None, data.n, data.width, data.near, data.rest)

    def transformed(batches):
        import pyarrow as pa

        for ids, whole, centred in apart.arrays(batches):
            largest = apart.width * (n * (int(np.abs(whole.astype("i8")).max(initial=0)) + 1)) ** 2
            kind = "i8" if largest < 1 << 63 else object
            away = n * whole.astype(kind) - np.array(rest, kind)
            squares = [s if s < 1 << 63 else None for s in np.square(away).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_pydict({
                id_col: pa.array(ids, pa.int64()), "n": pa.array([n] * len(ids), pa.int64()),
                "deviation": pa.array(squares, pa.int64()),
                "whitened": pa.array((centred @ scaled).tolist(), pa.list_(pa.float64())),
                "explained": pa.array([explained] * len(ids), pa.list_(pa.float64())),
                "identity_error": pa.array([error] * len(ids), pa.float64())})

    return data.blocks.mapInArrow(transformed, schema)
