"""The online classifier on Structured Streaming.

Labelled and unlabelled batch files arrive in folders; every micro-batch is
handled by a ``foreachBatch`` function that featurises its rows, scores them
with the latest *committed* model version and, for training streams, applies
one ``train_pairwise`` update and commits the result as a new version.

Exactly-once model updates.  ``foreachBatch`` may run a micro-batch again
after a failure (the engine replays batches whose progress was not recorded).
Every committed version records the writer (the stream's checkpoint folder)
and the micro-batch id; a replayed micro-batch whose version already exists
changes nothing.  Versions appear whole (see ``ModelStore``), so a reader never
sees a torn model.  Per-batch outputs are written to a folder per batch id in
overwrite mode, so a replay replaces rather than duplicates them.

Order.  A file source hands out files oldest first by modification time; with
``maxFilesPerTrigger=1`` each micro-batch is exactly one batch file.  The whole
app (``online_handler``) takes many files at a time and still gives each its
turn: the result is the same however the files are cut into micro-batches.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicvote.functions.labels import REASON_OK, label_id, label_reason
from topicvote.operators.features import (WORKER_LIMIT_BYTES, means_in_place, project_vocabulary, small_features,
                                          with_features)
from topicvote.operators.scoring import PairModel, classify, evaluate, models_frame
from topicvote.operators.multiscore import margins_by_model
from topicvote.operators.training import LOCAL_MAX_BYTES, SGDSettings, train_in_turn, train_pairwise
from topicvote.plans.file_jobs import KEY_FROM_FILE
from topicvote.sources.delimited import read_delimited
from topicvote.sources.model_store import ModelStore
from topicvote.sources.vectors import Vocabulary

CONTROL_SCHEMA = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: The folders that the online app watches.
ROLES = ("labelled", "test", "unlabelled", "control")

SUCCESS = "successfully saved"
FAILURE = "unsuccessful signal processing"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                fmt: str = "parquet", files_per_batch: int = 1) -> DataFrame:
    """A stream over the files arriving in ``folder``, ``files_per_batch`` at a time."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(folder))


def watch_folders(spark: SparkSession, root: str, files_per_batch: int = 1) -> DataFrame:
    """The app's folders of arriving files as one stream, oldest file first whatever its folder.

    ``root`` holds the folders ``labelled`` (to learn from), ``test`` (only scored),
    ``unlabelled`` (to classify) and ``control``; a row's ``role`` is its folder.
    Batches are delimited files named ``<batch_key>.<ext>``; control files hold
    one signal per line, and blank lines there count as none.
    """
    files = read_delimited(spark, f"{root}/{{{','.join(ROLES)}}}", "labelled", stream=True,
                           maxFilesPerTrigger=files_per_batch)
    path = F.col("_metadata.file_path")
    role = F.element_at(F.split(path, "/"), -2)
    # Unlabelled files have two fields, text and account; a signal is a line's only field.
    return files.select(
        role.alias("role"), F.regexp_extract("_metadata.file_name", KEY_FROM_FILE, 1).alias("batch_key"),
        "text", F.struct("_metadata.file_modification_time", path).alias("turn"),
        F.when(role.isin("labelled", "test"), F.col("label")).alias("label"),
        F.when(role == "unlabelled", F.col("label")).otherwise(F.col("account")).alias("account"),
        F.when(role == "control", F.col("text")).alias("value"), F.xxhash64(path, "text").alias("signal_id"))


def with_record_ids(batch: DataFrame) -> DataFrame:
    """Rows read from delimited files carry no id; give them one within their micro-batch."""
    return batch if "record_id" in batch.columns else batch.withColumn("record_id", F.monotonically_increasing_id())


def is_save_signal(value) -> F.Column:
    """True when the line, split on runs of whitespace, has the piece 'save' (case-sensitive)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.array_contains(F.split(v, r"\s+"), "save"), F.lit(False))


@dataclass
class OnlineContext:
    """What every micro-batch needs: vocabulary, class names and the model store."""

    spark: SparkSession
    vocab: Vocabulary
    names: list[str]
    store: ModelStore
    settings: SGDSettings = field(default_factory=SGDSettings)
    _model: tuple[int, PairModel] | None = None
    _commits: dict | None = None
    _projected: tuple[int, Vocabulary] | None = None

    @property
    def n_classes(self) -> int:
        return len(self.names)

    def current_model(self) -> PairModel:
        """The latest committed complete model.

        The store is re-read only when a listing shows a version this context
        has not seen (another writer, or the first call); the store stays the
        source of truth, the cache only saves reads.
        """
        own = self.store.own_versions()
        key = own[-1] if own else 0
        if self._model is None or self._model[0] != key:
            frame = self.store.latest()
            self._model = (key, PairModel.from_frame(frame, self.n_classes, self.names))
        return self._model[1]

    def with_margins(self, rows: DataFrame, model: PairModel) -> DataFrame:
        """Rows with the model's pair margins; the projected vocabulary is kept per version."""
        key = model.version if model.version is not None else -1
        if self._projected is None or self._projected[0] != key:
            if self._projected is not None:
                self._projected[1].table.unpersist()
            projected = project_vocabulary(self.vocab, model.weights)
            projected.table = projected.table.persist()
            self._projected = (key, projected)
        projected = self._projected[1]
        if projected.payload_bytes <= WORKER_LIMIT_BYTES:
            return means_in_place(rows, projected, out_col="margins")
        return with_features(rows, projected, out_col="margins")

    def committed_version(self, writer: str, batch_id: int) -> int | None:
        """The version a writer committed for a micro-batch, if any (read once per context)."""
        if self._commits is None:
            self._commits = self.store.commits()
        return self._commits.get((writer, batch_id))

    def with_labels(self, batch: DataFrame) -> DataFrame:
        return (batch.withColumn("label_id", label_id("label", self.n_classes))
                .withColumn("reason", label_reason("label", self.n_classes)))

    def commit(self, models: list[PairModel], files: list[dict], batch_id: int, writer: str) -> None:
        """Commit one version per trained file, in order."""
        facts = self.spark.createDataFrame(
            [(m.version, batch_id, f["key"], f["ok"], writer) for m, f in zip(models, files)],
            "version long, batch_id long, batch_key string, n_rows long, writer string")
        self.store.save_all(models_frame(self.spark, models).join(F.broadcast(facts), "version"), [m.version for m in models])
        if self._commits is not None:
            self._commits[(writer, batch_id)] = models[-1].version
        self._model = (models[-1].version, models[-1])

    def train_and_commit(self, valid: DataFrame, n_valid: int, batch_id: int, batch_key: str | None,
                         writer: str, model: PairModel) -> int:
        """One update on the valid rows and a new committed version; returns the version."""
        feats = small_features(valid, self.vocab, ["label_id"]).select("label_id", "features")
        res = train_pairwise(feats, model.weights, model.pairs, self.settings, n_rows=n_valid)
        trained = model.with_weights(res.weights)
        frame = trained.to_frame(self.spark)
        version = self.store.next_version()
        self.store.save(frame, version, batch_id=batch_id, batch_key=batch_key,
                        n_rows=n_valid, writer=writer)
        if self._commits is not None:
            self._commits[(writer, batch_id)] = version
        self._model = (version, trained.with_weights(res.weights, version))
        return version


def _summary(labelled: DataFrame) -> tuple[int, int, str | None]:
    """Valid and invalid record counts and the batch key, in one small aggregate."""
    ok = F.col("reason") == REASON_OK
    row = labelled.agg(F.count(F.when(ok, 1)).alias("ok"), F.count(F.when(~ok, 1)).alias("bad"),
                       F.min("batch_key").alias("key")).first()
    return int(row["ok"]), int(row["bad"]), row["key"]


def _quarantine(batch: DataFrame, folder: str | None, batch_id: int, n_bad: int) -> None:
    if folder is None or n_bad == 0:
        return
    bad = batch.where(F.col("reason") != REASON_OK).withColumn("batch_id", F.lit(batch_id))
    bad.write.mode("overwrite").parquet(f"{folder}/batch_{batch_id}")


def training_handler(ctx: OnlineContext, writer: str, quarantine_dir: str | None = None):
    """The ``foreachBatch`` function of online training (one update per micro-batch)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ctx.committed_version(writer, batch_id) is not None:
            return  # replay of a committed micro-batch
        labelled = ctx.with_labels(batch).persist()
        try:
            n_valid, n_bad, key = _summary(labelled)
            _quarantine(labelled, quarantine_dir, batch_id, n_bad)
            if n_valid == 0:
                return
            valid = labelled.where(F.col("reason") == REASON_OK)
            ctx.train_and_commit(valid, n_valid, batch_id, key, writer, ctx.current_model())
        finally:
            labelled.unpersist()

    return handle


def evaluation_handler(ctx: OnlineContext, out_dir: str, metrics_dir: str):
    """Score labelled micro-batches with the latest committed model; per-batch accuracy."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        model = ctx.current_model()
        valid = ctx.with_labels(batch).where(F.col("reason") == REASON_OK)
        scored = evaluate(ctx.with_margins(valid, model), model).persist()
        try:
            (scored.select("record_id", "correct", "predicted", "actual", "text")
             .write.mode("overwrite").parquet(f"{out_dir}/batch_{batch_id}"))
            summary = scored.groupBy("batch_key").agg(
                F.count(F.lit(1)).alias("n"), F.sum("correct").cast("long").alias("n_correct"))
            (summary.select(F.lit(batch_id).cast("int").alias("batch_id"), "batch_key", "n", "n_correct",
                            (F.col("n_correct") / F.col("n")).alias("accuracy"),
                            F.lit(model.version).cast("long").alias("model_version"))
             .write.mode("overwrite").parquet(f"{metrics_dir}/batch_{batch_id}"))
        finally:
            scored.unpersist()

    return handle


def classification_handler(ctx: OnlineContext, out_dir: str):
    """Classify unlabelled micro-batches; one output folder per batch id, replaced on replay."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        model = ctx.current_model()
        out = classify(ctx.with_margins(batch, model), model)
        (out.select("record_id", F.lit(batch_id).cast("int").alias("batch_id"), "batch_key",
                    "predicted", "text", "account", F.lit(model.version).cast("long").alias("model_version"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch_{batch_id}"))

    return handle


def export_models(saves: DataFrame, models: list[PairModel], export_dir: str) -> None:
    """Copy the model of each row of ``saves`` (signal_id, version) to ``<export_dir>/signal_id=<id>``, in one job.

    A replay replaces the copies of its own signals and leaves the others.
    """
    copies = saves.join(F.broadcast(models_frame(saves.sparkSession, models)), "version")
    (copies.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("signal_id").parquet(export_dir))


def control_handler(ctx: OnlineContext, status_dir: str, export_dir: str):
    """Handle control lines: a 'save' line exports the latest committed model."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.select("signal_id", is_save_signal("value").alias("saved"))
        flagged = flagged.withColumn("status", F.when(F.col("saved"), SUCCESS).otherwise(FAILURE)).persist()
        try:
            flagged.write.mode("overwrite").parquet(f"{status_dir}/batch_{batch_id}")
            model = ctx.current_model()
            export_models(flagged.where("saved").select("signal_id", F.lit(model.version).cast("long").alias("version")),
                          [model], export_dir)
        finally:
            flagged.unpersist()

    return handle


def counting_handler(source: str, out_dir: str):
    """Rows per micro-batch (and its batch key), one small table per batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("batch_key").agg(F.count(F.lit(1)).alias("n"))
        (counts.select(F.lit(source).alias("source"), F.lit(batch_id).cast("int").alias("batch_id"),
                       "batch_key", "n")
         .write.mode("overwrite").parquet(f"{out_dir}/{source}/batch_{batch_id}"))

    return handle


def read_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """All per-batch output tables below ``folder`` (one sub-folder per micro-batch)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)


def run_until_done(stream: DataFrame, handler, checkpoint: str, name: str | None = None,
                   available_now: bool = True, processing_time: str | None = None):
    """Start a ``foreachBatch`` query; with ``available_now`` wait until the folder is drained."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _long_array(values: list[int | None]) -> F.Column:
    """A constant array, written as one text: long ones are slow to plan with an expression for each value."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _accuracy(n_correct: str, n: str) -> F.Column:
    return F.try_divide(F.col(n_correct), F.col(n)).alias("accuracy")


def _train_files(ctx: OnlineContext, rows: DataFrame, files: list, batch_id: int, writer: str) -> list[PairModel]:
    """The model before the first of ``files`` and after each of them, committed in this order.

    ``files`` are labelled files with valid records.  Those committed by an
    earlier run of the same micro-batch keep their versions.
    """
    done = ctx.store.versions_of(writer, batch_id) if ctx.committed_version(writer, batch_id) is not None else []
    if done:
        models = [PairModel.from_frame(ctx.store.latest(**which), ctx.n_classes, ctx.names)
                  for which in ({"before": done[0]}, *({"version": v} for v in done))]
    else:
        models = [ctx.current_model()]
    left = files[len(done):]
    width = ctx.vocab.dim * 8
    while left:
        # Neighbouring files that fit into one task together are trained there, one after the other.
        count, size = 1, left[0]["ok"] * width
        while count < len(left) and size + left[count]["ok"] * width <= LOCAL_MAX_BYTES:
            size += left[count]["ok"] * width
            count += 1
        group, left = left[:count], left[count:]
        places = [f["place"] for f in group]
        valid = rows.where(F.col("place").isin(places) & (F.col("reason") == REASON_OK))
        weights = train_in_turn(valid, "place", places, models[-1].weights, models[-1].pairs, ctx.settings,
                                n_rows=sum(f["ok"] for f in group))
        first = ctx.store.next_version()
        trained = [models[-1].with_weights(w, first + i) for i, w in enumerate(weights)]
        ctx.commit(trained, group, batch_id, writer)
        models += trained
    return models


def online_handler(ctx: OnlineContext, writer: str, predictions_dir: str, report_dir: str,
                   status_dir: str, export_dir: str, quarantine_dir: str | None = None,
                   test_dir: str | None = None):
    """The whole app on one stream of files, each taking its turn in the order of ``turn``.

    An unlabelled file is classified with the model of its turn and written to a
    folder of its own; a control file's save lines export that model; a labelled
    file is scored with it, then trained on (a new version).  A test file is only
    scored: its records and accuracy go below ``test_dir``.  Rows carry ``role``
    and ``turn``; ``watch_folders`` makes such a stream of the app's folders.

    A micro-batch trains on its labelled files first, one after the other, and
    keeps every model in between; all its files are then scored together, each
    with its own.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = ctx.with_labels(with_record_ids(batch))
        batch = small_features(batch, ctx.vocab, [c for c in batch.columns if c != "record_id"]).persist()
        rows = None
        try:
            ok = F.col("reason") == REASON_OK
            files = [f.asDict() for f in batch.groupBy("turn", "role").agg(
                F.count_if(ok).alias("ok"), F.count_if(~ok).alias("bad"), F.min("batch_key").alias("key"))
                .orderBy("turn", "role").collect()]                       # one row per file
            for place, f in enumerate(files):
                f["place"] = place
            places = ctx.spark.createDataFrame(
                [(f["turn"], f["role"], f["place"]) for f in files], batch.select("turn", "role", F.lit(0).alias("place")).schema)
            rows = batch.join(F.broadcast(places), ["turn", "role"]).persist()
            labelled = [f for f in files if f["role"] == "labelled"]
            _quarantine(rows.where("role = 'labelled'"), quarantine_dir, batch_id, sum(f["bad"] for f in labelled))
            trained = [f["place"] for f in labelled if f["ok"]]
            models = _train_files(ctx, rows, [f for f in labelled if f["ok"]], batch_id, writer)
            # The model of a file's turn is the one after all the files trained on before it.
            turns = [bisect_left(trained, f["place"]) for f in files]
            versions, model_of = _long_array([models[t].version for t in turns]), F.get(_long_array(turns), "place")
            scored = (rows.where("role <> 'control'").withColumn("model_version", F.get(versions, "place"))
                      .withColumn("margins", margins_by_model("features", model_of, [m.weights for m in models])))
            roles = {f["role"] for f in files}
            if "unlabelled" in roles:
                found = classify(scored.where("role = 'unlabelled'"), models[0])
                (found.select("record_id", F.lit(batch_id).cast("int").alias("batch_id"), "batch_key", "predicted", "text",
                              "account", "model_version", F.col("place").alias("file"))
                 .write.mode("overwrite").partitionBy("file").parquet(f"{predictions_dir}/batch_{batch_id}"))
            if "test" in roles and test_dir is not None:
                found = evaluate(scored.where(ok & (F.col("role") == "test")), models[0])
                path = f"{test_dir}/records/batch_{batch_id}"
                (found.select("record_id", "correct", "predicted", "actual", "text", "batch_key", "model_version", "place")
                 .write.mode("overwrite").parquet(path))
                (ctx.spark.read.parquet(path).groupBy("place", "batch_key", "model_version")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("correct").cast("long").alias("n_correct"))
                 .select(F.lit(batch_id).cast("int").alias("batch_id"), "batch_key", "n", "n_correct",
                         _accuracy("n_correct", "n"), "model_version")
                 .write.mode("overwrite").parquet(f"{test_dir}/accuracy/batch_{batch_id}"))
            if "control" in roles:
                signals = rows.where("role = 'control'").select(
                    "signal_id", F.get(versions, "place").alias("version"), is_save_signal("value").alias("saved"))
                (signals.select("signal_id", "saved", F.when(F.col("saved"), SUCCESS).otherwise(FAILURE).alias("status"))
                 .write.mode("overwrite").parquet(f"{status_dir}/batch_{batch_id}"))
                export_models(signals.where("saved").drop("saved"), models, export_dir)
            if labelled:
                hits = dict(evaluate(scored.where(ok & (F.col("role") == "labelled")), models[0])
                            .groupBy("place").agg(F.sum("correct")).collect())
                report = [(batch_id, f["place"], f["key"], models[turns[f["place"]]].version, f["ok"], hits.get(f["place"], 0))
                          for f in labelled]
                (ctx.spark.createDataFrame(report, "batch_id long, place int, batch_key string, model_version long, "
                                                   "n long, n_correct long")
                 .select("*", _accuracy("n_correct", "n")).coalesce(1)
                 .write.mode("overwrite").parquet(f"{report_dir}/batch_{batch_id}"))
        finally:
            batch.unpersist()
            if rows is not None:
                rows.unpersist()

    return handle
