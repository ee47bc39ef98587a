"""Jobs that score posts with a saved one-vs-one model and report on the results.

All of them share one plan shape: clean each post's text, look its tokens up
in the vocabulary projected through the model (the highest complete version),
average the known tokens' margins per record, vote as a projection, then
aggregate.  Reports that need only small per-record columns carry them through
the per-record aggregate and need no join back to the posts; the shuffles are
that aggregate and the final, partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicvote.operators import metrics
from topicvote.operators.multiscore import accuracy_under_models
from topicvote.operators.probabilities import fit_curves, probabilities
from topicvote.operators.ranking import rank_within
from topicvote.operators.scoring import PairModel, classify, evaluate, score
from topicvote.plans.inputs import Inputs
from topicvote.session import work_dir
from topicvote.sources import tables as tb
from topicvote.sources.model_store import complete_versions


def _pair_rows(model: PairModel) -> F.Column:
    """The model's pairs as an array of (p, class_a, class_b) structs."""
    return F.array(*[F.struct(F.lit(p).alias("p"), F.lit(a).alias("class_a"), F.lit(b).alias("class_b"))
                     for p, (a, b) in enumerate(model.pairs)])


def _unlabelled_scored(inp: Inputs, model: PairModel | None = None) -> DataFrame:
    """Unlabelled records (id and batch key) with margins, votes and winners."""
    model = model or inp.model()
    return score(inp.with_margins(inp.table(tb.UNLABELLED_POSTS), model, keys=["batch_key"]), model)


def _evaluated(inp: Inputs, records: DataFrame | None = None, model: PairModel | None = None,
               vector_set: str = "lower", lowercase: bool = False,
               keys: list[str] | None = ("batch_key", "label_id")) -> DataFrame:
    """Valid labelled records scored and marked correct; ``keys=None`` keeps every column."""
    recs = inp.labelled_valid() if records is None else records
    model = model or inp.model()
    scored = inp.with_margins(recs, model, vector_set, lowercase,
                              keys=None if keys is None else list(keys))
    return evaluate(scored, model)


def holdout_key(inp: Inputs) -> str:
    """The newest batch key, held out for testing."""
    return inp.table(tb.LABELLED_BATCHES).agg(F.max("batch_key")).first()[0]


# --- per record and pair -------------------------------------------------------

def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A margin and a 0/1 prediction for every unlabelled record under each pair model."""
    inp = Inputs(spark, data_dir)
    model = inp.model()
    scored = _unlabelled_scored(inp, model)
    pairs = scored.select("record_id", "margins", F.explode(_pair_rows(model)).alias("pair"))
    m = F.col("margins")[F.col("pair.p")]
    return pairs.select("record_id", "pair.class_a", "pair.class_b", m.alias("margin"),
                        F.when(m > 0, 1).otherwise(0).alias("prediction"))


def positive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records each binary pair model calls positive (margin > 0)."""
    return (score_pairs(spark, data_dir).where(F.col("prediction") == 1)
            .select("class_a", "class_b", "record_id"))


def binary_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair model: records predicted positive and negative."""
    inp = Inputs(spark, data_dir)
    model = inp.model()
    scored = _unlabelled_scored(inp, model)
    n_pos = F.array(*[F.sum(F.when(F.col("margins")[p] > 0, 1).otherwise(0)).cast("long")
                      for p in range(len(model.pairs))])
    totals = scored.agg(n_pos.alias("n_pos"), F.count(F.lit(1)).alias("n"))
    rows = totals.select("n_pos", "n", F.explode(_pair_rows(model)).alias("pair"))
    pos = F.col("n_pos")[F.col("pair.p")]
    return rows.select("pair.class_a", "pair.class_b", pos.alias("n_pos"),
                       (F.col("n") - pos).alias("n_neg"))


# --- per record --------------------------------------------------------------

def tally_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unlabelled record, the votes each class gets from the pair models."""
    return _unlabelled_scored(Inputs(spark, data_dir)).select("record_id", "votes")


def vote_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unlabelled record, all classes tied for the most votes."""
    return _unlabelled_scored(Inputs(spark, data_dir)).select("record_id", "winners")


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled posts with their winning class names, text and known-token count."""
    inp = Inputs(spark, data_dir)
    model = inp.model()
    out = classify(inp.with_margins(inp.table(tb.UNLABELLED_POSTS), model), model)
    return out.select("record_id", "predicted", "text", "n_known")


def classify_with_probabilities(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every unlabelled record with a calibrated probability for each class, and the likeliest class.

    Calibrated on all labelled batches but the newest.  On that one, the log loss
    and the calibration error (how far the top probability is from the share of
    right answers, over ten equal ranges of it) are written to ``report_dir``.
    """
    inp = Inputs(spark, data_dir)
    model, newest = inp.model(), holdout_key(inp)
    path = work_dir(spark, "labelled-margins")
    inp.with_margins(inp.labelled_valid(), model, keys=["batch_key", "label_id"]).write.parquet(path)
    labelled = spark.read.parquet(path)
    curves = fit_curves(labelled.where(F.col("batch_key") < F.lit(newest)), model.pairs)
    p = probabilities("margins", curves, model.pairs, model.n_classes)

    top = F.array_max("probabilities")
    judged = labelled.where(F.col("batch_key") == F.lit(newest)).withColumn("probabilities", p).select(
        (-F.log(F.greatest(F.get("probabilities", "label_id"), F.lit(1e-15)))).alias("loss"), top.alias("top"),
        (F.get("probabilities", "label_id") == top).cast("int").alias("right"))
    ranges = judged.groupBy(F.least(F.floor(F.col("top") * 10), F.lit(9))).agg(
        F.count(F.lit(1)).alias("n"), F.sum("loss").alias("loss"), F.abs(F.sum("top") - F.sum("right")).alias("off"))
    (ranges.agg(F.sum("n").alias("n"), (F.sum("loss") / F.sum("n")).alias("log_loss"),
                (F.sum("off") / F.sum("n")).alias("calibration_error"))
     .write.parquet(report_dir or work_dir(spark, "calibration")))

    rows = inp.with_margins(inp.table(tb.UNLABELLED_POSTS), model, keys=[]).withColumn("probabilities", p)
    names = F.array(*map(F.lit, inp.names))
    return rows.select("record_id", "probabilities",
                       F.get(names, (F.array_position("probabilities", top) - 1).cast("int")).alias("top_name"),
                       top.alias("top_probability"))


def evaluate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled records with a valid label, classified and marked correct or not."""
    out = _evaluated(Inputs(spark, data_dir), keys=None)
    return out.select("record_id", "batch_key", "correct", "predicted", "actual", "text")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled record with its stored label, true class name and predicted names."""
    inp = Inputs(spark, data_dir)
    model = inp.model()
    scored = inp.with_margins(inp.labelled(), model, keys=["batch_key", "account", "label", "label_id"])
    out = evaluate(scored, model)
    return out.select("record_id", "batch_key", "account", "label", "actual", "predicted")


def export_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classified unlabelled posts with the winners as JSON text; also written as CSV.

    The file has a header ``text,predicted`` and quotes fields that need it.
    """
    rows = classify_posts(spark, data_dir).select(
        "record_id", "text", F.to_json("predicted").alias("predicted"))
    target = out_dir or work_dir(spark, "export_predictions")
    (rows.select("text", "predicted").write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))
    return rows


def compare_model_versions(spark: SparkSession, data_dir: str, version_a: int = 4,
                           version_b: int = 5) -> DataFrame:
    """The same unlabelled posts under two saved versions, flagged where they differ."""
    import numpy as np

    from topicvote.operators.scoring import votes, winner_names
    inp = Inputs(spark, data_dir)
    model_a, model_b = inp.model(version_a), inp.model(version_b)
    both = model_a.with_weights(np.vstack([model_a.weights, model_b.weights]))
    # One pass: the vocabulary is projected through both models side by side.
    scored = inp.with_margins(inp.table(tb.UNLABELLED_POSTS), both, keys=[])
    n = len(model_a.pairs)
    m_a, m_b = F.slice("margins", 1, n), F.slice("margins", n + 1, n)
    out = scored.select("record_id",
                        winner_names(votes(m_a, model_a), inp.names).alias("predicted_a"),
                        winner_names(votes(m_b, model_b), inp.names).alias("predicted_b"))
    return out.withColumn("same", F.col("predicted_a") == F.col("predicted_b"))


def _smallest_lead(model: PairModel, c: int) -> F.Column:
    """How clearly class ``c`` beats the others: its smallest margin over any of them."""
    leads = [F.col("margins")[p] if a == c else -F.col("margins")[p]
             for p, (a, b) in enumerate(model.pairs) if c in (a, b)]
    return F.array_min(F.array(*leads))


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled records that the vote gets wrong, ranked within their true class, surest errors first.

    ``margin`` is the winner's smallest lead over the other classes (the largest
    such lead among tied winners).
    """
    inp = Inputs(spark, data_dir)
    model = inp.model()
    wrong = _evaluated(inp, model=model, keys=None).where(F.col("correct") == 0)
    leads = F.array(*[_smallest_lead(model, c) for c in range(model.n_classes)])
    errors = wrong.select("record_id", "batch_key", "actual", "predicted", "votes", "text", "winners",
                          leads.alias("leads"))
    errors = errors.withColumn("margin", F.array_max(F.transform("winners", lambda c: F.get("leads", c))))
    ranked = rank_within(errors.drop("winners", "leads"), "actual", [F.desc("margin"), F.asc("record_id")])
    return ranked.select("record_id", "batch_key", "actual", F.col("rank").cast("int").alias("rank"),
                         "margin", "predicted", "votes", "text")


def pair_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair model judged alone on the valid records of its own two classes."""
    inp = Inputs(spark, data_dir)
    model = inp.model()
    scored = inp.with_margins(inp.labelled_valid(), model, keys=["label_id"])
    positive = F.array(*[F.count_if(F.col("margins")[p] > 0) for p in range(len(model.pairs))])
    per_class = scored.groupBy("label_id").agg(F.count(F.lit(1)).alias("n"), positive.alias("positive"))
    pairs = spark.range(1).select(F.inline(_pair_rows(model)))
    met = pairs.join(per_class, F.col("label_id").isin(F.col("class_a"), F.col("class_b")), "left")
    is_a, is_b = F.col("label_id") == F.col("class_a"), F.col("label_id") == F.col("class_b")
    said_a = F.get("positive", F.col("p"))

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    counts = met.groupBy("class_a", "class_b").agg(
        total(is_a, F.col("n")).alias("n_a"), total(is_b, F.col("n")).alias("n_b"),
        total(is_a, said_a).alias("hit_a"), total(is_b, F.col("n") - said_a).alias("hit_b"))
    return counts.withColumn("accuracy", F.try_divide(F.col("hit_a") + F.col("hit_b"), F.col("n_a") + F.col("n_b")))


# --- per batch and per class -------------------------------------------------

def accuracy_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the share of valid labelled records whose true class is among the winners."""
    return metrics.accuracy(_evaluated(Inputs(spark, data_dir)), ["batch_key"])


def accuracy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by time (week or batch), account and true class, with every subtotal.

    A column that a row does not split by is null.  Records are counted once per
    batch, account and class; the subtotals add up these counts.
    """
    inp = Inputs(spark, data_dir)
    rows = metrics.accuracy(_evaluated(inp, keys=["batch_key", "account", "label_id"]), ["batch_key", "account", "actual"])
    date = F.try_to_timestamp(F.substring("batch_key", 1, 8), F.lit("yyyyMMdd")).cast("date")
    sunday = F.date_format(F.date_sub(date, F.dayofweek(date) - 1), "yyyyMMdd")
    rows = rows.withColumn("week", F.coalesce(F.when(F.col("batch_key").rlike(r"^\d{8}"), sunday), F.lit("")))
    splits = [[*time, *account, *actual] for time in ([], ["week"], ["week", "batch_key"])
              for account in ([], ["account"]) for actual in ([], ["actual"])]
    names = ["week", "batch_key", "account", "actual"]
    totals = rows.groupingSets([[F.col(c) for c in split] for split in splits], *names).agg(
        F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"))
    return totals.where("n > 0").select(*names, "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))


def confusion_matrix(spark: SparkSession, data_dir: str, batch_key: str | None = None) -> DataFrame:
    """Dense confusion counts (true name x predicted name, plus 'Other'), ties counted."""
    inp = Inputs(spark, data_dir)
    recs = inp.labelled_valid()
    if batch_key is not None:
        recs = recs.where(F.col("batch_key") == batch_key)
    return metrics.confusion_matrix(_evaluated(inp, recs), inp.names)


def per_class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true class: how often it is among the winners, and how often it is predicted."""
    inp = Inputs(spark, data_dir)
    return metrics.per_class_recall(_evaluated(inp), inp.names)


def tied_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: records, records with two or more winners, records with no known word."""
    inp = Inputs(spark, data_dir)
    model = inp.model()
    scored = score(inp.with_margins(inp.table(tb.LABELLED_BATCHES), model, keys=["batch_key"]), model)
    return scored.groupBy("batch_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.size("winners") >= 2, 1).otherwise(0)).cast("long").alias("n_tied"),
        F.sum(F.when(F.col("n_known") == 0, 1).otherwise(0)).cast("long").alias("n_zero"))


def topic_mix_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted topic among a batch's unlabelled posts, ties split evenly."""
    inp = Inputs(spark, data_dir)
    return metrics.topic_mix(_unlabelled_scored(inp), "batch_key", inp.names)


def accuracy_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every complete saved version on the held-out newest batch.

    All versions are scored in one pass over the holdout's features.
    """
    inp = Inputs(spark, data_dir)
    complete = complete_versions(inp.table(tb.PAIR_WEIGHTS), inp.n_classes)
    versions = sorted(r[0] for r in complete.select("version").distinct().collect())
    models = [inp.model(v) for v in versions]
    holdout = inp.labelled_valid().where(F.col("batch_key") == holdout_key(inp))
    feats = inp.featurize(holdout)
    counts = accuracy_under_models(feats, models)
    index = spark.createDataFrame(list(enumerate(versions)), "model_index int, version long")
    return (index.join(counts, "model_index").select(
        "version", "n", "n_correct", F.try_divide(F.col("n_correct"), F.col("n")).alias("accuracy")))


def accuracy_by_vector_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the saved model under each word-vector set.

    'lower' is used as stored; 'cased' is read with lower-cased keys.
    """
    inp = Inputs(spark, data_dir)
    model = inp.model()
    holdout = inp.labelled_valid().where(F.col("batch_key") == holdout_key(inp))
    parts = []
    for vector_set, lowercase in (("lower", False), ("cased", True)):
        ev = _evaluated(inp, holdout, model, vector_set, lowercase)
        parts.append(ev.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("n_known") == 0, 1).otherwise(0)).cast("long").alias("n_known_zero"),
            F.sum("correct").cast("long").alias("n_correct"))
            .select(F.lit(vector_set).alias("vector_set"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n")))



# DuckDB SQL over the same tables (registered as views under their names), used by
# the tests as an independent statement of what the jobs above return.

#: Winners per record of a record table: tokens cleaned with list functions,
#: each known token's dot product with every pair of the highest complete
#: version, averaged per record (zero without known tokens), one vote per pair,
#: all top classes.
_RECORD_WINNERS_SQL = r"""
WITH n AS (
  SELECT record_id,
    replace(replace(regexp_replace(lower(coalesce(text, '')), 'http[^ \t\n\r\f\x0B]*', '', 'g'),
                    'via', ' '), '$', 'dollar') AS s
  FROM {records}),
m AS (
  SELECT record_id,
    replace(replace(replace(replace(replace(regexp_replace(s, '<[^<>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS s
  FROM n),
occ AS (
  SELECT record_id, unnest(
    list_filter(
      list_transform(
        list_filter(string_split(regexp_replace(s, '[!-/:-@\[-`{{-~]', '', 'g'), ' '),
                    lambda x: NOT regexp_full_match(x, '\p{{Nd}}+')),
        lambda x: regexp_replace(x, '[^\p{{L}}\p{{N}}]', '', 'g')),
      lambda x: x <> '')) AS word
  FROM m),
rows AS (SELECT DISTINCT version, class_a, class_b, weights FROM pair_weights
         WHERE class_a >= 0 AND class_a < class_b AND class_b <= 5),
model AS (SELECT class_a, class_b, weights FROM rows
          WHERE version = (SELECT max(version) FROM
                           (SELECT version FROM rows GROUP BY version HAVING count(*) = 15))),
known AS (SELECT o.record_id, CAST(v.vector AS DOUBLE[]) AS vector
          FROM occ o JOIN word_vectors v ON v.vector_set = 'lower' AND v.word = o.word),
margins AS (SELECT k.record_id, p.class_a, p.class_b, avg(list_inner_product(k.vector, p.weights)) AS margin
            FROM known k, model p GROUP BY ALL),
pair_votes AS (
  SELECT u.record_id, CASE WHEN coalesce(g.margin, 0) > 0 THEN p.class_a ELSE p.class_b END AS cls
  FROM {records} u CROSS JOIN model p
  LEFT JOIN margins g ON g.record_id = u.record_id AND g.class_a = p.class_a AND g.class_b = p.class_b),
votes AS (SELECT record_id, cls, count(*) AS v FROM pair_votes GROUP BY ALL),
tops AS (SELECT record_id, cls, v, max(v) OVER (PARTITION BY record_id) AS top FROM votes)
SELECT record_id, list_sort(list(cls)) AS winners FROM tops WHERE v = top GROUP BY record_id
"""

UNLABELLED_WINNERS_SQL = _RECORD_WINNERS_SQL.format(records="unlabelled_posts")

#: Per batch: valid labelled records, how many have their class among the winners, the share.
LABELLED_ACCURACY_SQL = """
WITH valid AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(trim(label), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                                 AND TRY_CAST(trim(label) AS DOUBLE) IN (0, 1, 2, 3, 4, 5)
                                THEN CAST(TRY_CAST(trim(label) AS DOUBLE) AS INTEGER) END AS label_id
                 FROM labelled_batches)
  WHERE label_id IS NOT NULL),
w AS (""" + _RECORD_WINNERS_SQL.format(records="valid") + """)
SELECT v.batch_key, count(*) AS n,
       sum(CASE WHEN list_contains(w.winners, v.label_id) THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN list_contains(w.winners, v.label_id) THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM valid v JOIN w ON w.record_id = v.record_id
GROUP BY v.batch_key
"""
