"""The operators applied to the ``documents`` table of a data folder.

Each job is a function of ``(spark, data_dir)``.  Tokenizer files are looked up
in ``tokenizer_dir``, by default the folder named by the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicvote.llm import (bpe, collocations, inner_products, multiset_hash, packing, quality_classifier, quality_rules,
                           secrets, simhash, tables, token_counts, token_files, toxicity, whitening)
from topicvote.llm.labelled import held_out

#: Tokens of a training sequence, and of a document that is over the limit.
SEQUENCE_TOKENS, LIMIT_TOKENS = 2048, 4096
#: Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
#: Words of a shingle, and differing bits of linked fingerprints.
SHINGLE_WORDS, RADIUS_BITS = 4, 4
#: Nearest vectors of a query, one in how many vectors is one, and whitened components.
NEAREST, QUERY_EVERY, COMPONENTS = 5, 50, 32


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to seekable files and describe what the files hold."""
    docs = tables.read(spark, data_dir, "documents")
    ids = bpe.encode("text", _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    ended = F.concat(ids, F.unhex(F.lit("02000000")))
    store = token_files.write(docs, ended, tables.new_folder(spark, "token-files"))
    return store.documents().select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per placed piece."""
    pieces = token_pieces(tables.read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_dir)
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS, ["row", "piece"])


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents' ids, each ended by id 0, cut to the sequence length and kept as a table.

    ``row`` tells apart documents whose ids repeat.
    """
    ids = bpe.encode("text", _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    pieces = packing.cut(docs, F.concat(ids, F.unhex(F.lit("00000000"))), SEQUENCE_TOKENS)
    return tables.keep(pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"),
                       "token-pieces")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and give digests of both."""
    path = _tokenizer(tokenizer_dir, "word_bpe_49k.json")
    docs = tables.read(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode("text", path).alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode("ids", path), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          cache_path: str | None = None) -> DataFrame:
    """Token counts of every document, and whether it is over 4096 tokens.

    ``cache_path`` keeps counts between runs; without it a run starts a new cache.
    """
    docs = tables.read(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, _tokenizer(tokenizer_dir, "piece_bpe_32k.model"),
                                       cache_path or tables.new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity, with the nearest labelled examples as evidence."""
    docs, labels = tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels")
    return _judged(toxicity.score(docs, labels, "toxic"), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for quality."""
    docs, labels = tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels")
    scored = quality_classifier.score(spark, quality_classifier.fit(docs, labels, "quality"))
    return _judged(docs.select("doc_id", scored("text").alias("score")), GOOD_FROM)


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    others = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), *others)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every text, and whether the quality rules keep it."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = quality_rules.judge(docs, keep_text=False)
    return judged.select("doc_id", "quality.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every text and the smallest id of its near-duplicate group."""
    found = simhash.groups(tables.read(spark, data_dir, "documents"), SHINGLE_WORDS, RADIUS_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent fingerprints of every text and of an edited one, with their likeness."""
    return multiset_hash.compare_with_edits(tables.read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every text.  A source is an owner, and a document a repository."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    found = secrets.scan(docs, F.col("source"), F.col("doc_id"), keep_text=False)
    base = [kind for kind, *_ in secrets.BASE]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(of_kind, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        listed(F.filter("secrets", lambda s: s["live"])).alias("live_spans"))


def _whole_vectors(spark: SparkSession, data_dir: str, scale: int, shift: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down, plus ``shift``.

    Vectors with null or non-finite components become null.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")) + shift)
    return tables.read(spark, data_dir, "embeddings").select("vec_id", F.when(finite, whole).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one in fifty vectors, the five others with the largest inner product."""
    vectors = _whole_vectors(spark, data_dir, 256, 0)
    return inner_products.largest_products(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEAREST)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's whitened components, one row for each."""
    found = whitening.whiten(_whole_vectors(spark, data_dir, 64, 1_000_000), COMPONENTS)
    rows = found.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", "at").alias("explained"), "identity_error")


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, with their counts."""
    return collocations.collocations(tables.read(spark, data_dir, "documents"))
