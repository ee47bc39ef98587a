"""The versioned store of one-vs-one models.

A model is one weight vector per class pair (a, b), a < b.  The store keeps
every saved version; a version is *complete* when it holds all K(K-1)/2 pairs.
Readers only ever see complete versions, so a torn write (some pairs missing)
is never used.  Identical repeated rows count once.

Layout of a writable store: ``<root>/version=<n>/`` Parquet folders.  A new
version is written under a hidden staging name and renamed into place once all
its pairs are written, so it appears whole or not at all.  A store may also
name read-only base tables (such as the shipped ``pair_weights``) whose
versions it continues.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType([
    T.StructField("class_a", T.IntegerType()),
    T.StructField("class_b", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("writer", T.StringType()),
    T.StructField("version", T.LongType()),
])

MODEL_COLUMNS = ["version", "class_a", "class_b", "weights"]


def n_pairs(n_classes: int) -> int:
    return n_classes * (n_classes - 1) // 2


def complete_versions(weights: DataFrame, n_classes: int = 6) -> DataFrame:
    """Rows of complete versions only, identical repeats once."""
    valid = (weights.where((F.col("class_a") >= 0) & (F.col("class_a") < F.col("class_b"))
                           & (F.col("class_b") <= n_classes - 1))
             .dropDuplicates(["version", "class_a", "class_b"]))
    full = (valid.groupBy("version").agg(F.count(F.lit(1)).alias("_pairs"))
            .where(F.col("_pairs") == n_pairs(n_classes)).select("version"))
    return valid.join(full, "version", "left_semi")


def latest_complete_model(weights: DataFrame, version: int | None = None,
                          n_classes: int = 6) -> DataFrame:
    """The pairs of one complete version: the named one, else the highest.

    A named version that is not complete is an error, not a partial model.
    """
    complete = complete_versions(weights, n_classes)
    if version is None:
        top = complete.agg(F.max("version")).first()[0]
        if top is None:
            raise ValueError("the model store holds no complete version")
        version = int(top)
    elif complete.where(F.col("version") == version).limit(1).count() == 0:
        raise ValueError(f"model version {version} is not complete")
    return (complete.where(F.col("version") == F.lit(version).cast("long"))
            .select(*MODEL_COLUMNS).orderBy("class_a", "class_b"))


def highest_version(weights: DataFrame) -> int:
    """The highest version present, torn or not (0 for an empty store)."""
    top = weights.agg(F.max("version")).first()[0]
    return int(top) if top is not None else 0


class ModelStore:
    """A writable model store, optionally continuing read-only base tables."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None,
                 n_classes: int = 6):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.n_classes = n_classes

    # -- file system helpers (Hadoop FileSystem, so any cluster store works) --
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _has_versions(self) -> bool:
        if not self._exists(self.root):
            return False
        fs, p = self._fs_path(self.root)
        return any(s.getPath().getName().startswith("version=") for s in fs.listStatus(p))

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={int(version)}"

    # -- reading --
    def read(self) -> DataFrame:
        """All rows of the store, base tables included: version, class_a, class_b, weights, ..."""
        parts = []
        if self.base is not None:
            b = self.base
            for field in STORE_SCHEMA.fields:
                if field.name not in b.columns:
                    b = b.withColumn(field.name, F.lit(None).cast(field.dataType))
            parts.append(b.select(*[F.col(f.name).cast(f.dataType) for f in STORE_SCHEMA.fields]))
        if self._has_versions():
            own = (self.spark.read.schema(STORE_SCHEMA).option("basePath", self.root)
                   .parquet(self.root))
            parts.append(own.select(*[f.name for f in STORE_SCHEMA.fields]))
        if not parts:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def complete(self) -> DataFrame:
        return complete_versions(self.read(), self.n_classes)

    def highest_version(self) -> int:
        return highest_version(self.read())

    def latest(self, version: int | None = None, before: int | None = None) -> DataFrame:
        """The complete version ``version``, or else the highest one (below ``before``, if given)."""
        rows = self.read() if before is None else self.read().where(F.col("version") < before)
        return latest_complete_model(rows, version, self.n_classes)

    def own_versions(self) -> list[int]:
        """Versions committed to this store's folder (a file listing, no Spark job)."""
        if not self._exists(self.root):
            return []
        fs, p = self._fs_path(self.root)
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def base_highest(self) -> int:
        """The highest version of the read-only base tables (0 without any)."""
        if not hasattr(self, "_base_highest"):
            self._base_highest = highest_version(self.base) if self.base is not None else 0
        return self._base_highest

    def next_version(self) -> int:
        own = self.own_versions()
        return max([self.base_highest()] + own) + 1

    def commits(self) -> dict[tuple[str, int], int]:
        """(writer, batch id) -> version for every version this store's writers committed."""
        if not self._has_versions():
            return {}
        rows = (self.read().where(F.col("writer").isNotNull())
                .select("writer", "batch_id", "version").distinct().collect())
        return {(r["writer"], int(r["batch_id"])): int(r["version"]) for r in rows
                if r["batch_id"] is not None}

    def versions_of(self, writer: str, batch_id: int) -> list[int]:
        """All versions that a writer committed for one micro-batch, in order."""
        own = self.read().where((F.col("writer") == writer) & (F.col("batch_id") == batch_id))
        return sorted(r["version"] for r in own.select("version").distinct().collect())

    # -- writing --
    def save(self, model: DataFrame, version: int, batch_id: int | None = None,
             batch_key: str | None = None, n_rows: int | None = None,
             writer: str | None = None) -> int:
        """Write a complete model as ``version``; visible only once fully written."""
        final = self.version_path(version)
        if self._exists(final):
            raise FileExistsError(f"model version {version} already exists")
        rows = model.select(
            F.col("class_a").cast("int"), F.col("class_b").cast("int"),
            F.col("weights").cast("array<double>"),
            F.current_timestamp().alias("saved_at"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(batch_key).cast("string").alias("batch_key"),
            F.lit(n_rows).cast("long").alias("n_rows"),
            F.lit(writer).cast("string").alias("writer"))
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        rows.coalesce(1).write.mode("errorifexists").parquet(staging)
        self._publish(staging, version)
        return version

    def save_all(self, models: DataFrame, versions: list[int]) -> None:
        """Write several complete models in one job; each becomes visible whole, in the order of ``versions``.

        ``models`` has the columns of the store but ``saved_at``.
        """
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        rows = models.withColumn("saved_at", F.current_timestamp()).select(*[f.name for f in STORE_SCHEMA.fields])
        rows.coalesce(1).write.mode("errorifexists").partitionBy("version").parquet(staging)
        try:
            for version in versions:
                self._publish(f"{staging}/version={version}", version)
        finally:
            fs, path = self._fs_path(staging)
            fs.delete(path, True)

    def _publish(self, staging: str, version: int) -> None:
        """Rename a written version into place."""
        fs, src = self._fs_path(staging)
        _, dst = self._fs_path(self.version_path(version))
        if not fs.rename(src, dst):
            raise FileExistsError(f"model version {version} was committed concurrently")
        # Renaming onto a folder that another writer has just committed moves ours into it.
        nested = self.spark._jvm.org.apache.hadoop.fs.Path(dst, src.getName())
        if fs.exists(nested):
            fs.delete(nested, True)
            raise FileExistsError(f"model version {version} was committed concurrently")
