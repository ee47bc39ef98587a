"""Word vectors learned from text with joins and grouped sums alone.

Every context word has a fixed pseudo-random direction of +1 and -1, the bits
of its hash.  A word's vector is the sum of the directions of the words near it,
each weighted by how much oftener the two meet than chance would have it.  So
words with like contexts get like vectors, and no task holds the vocabulary.

Two words meet as often one way as the other.  So each pair is counted once, and
a task adds up the pairs of a block of texts before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicvote.session import keep

#: Words of the texts whose pairs a task adds up together, and pairs passed on at a time.
BLOCK_WORDS, PASSED_ON = 500_000, 100_000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """The word lists of the batches, joined until a block has enough words."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += len(held[-1].flatten())
        if size >= BLOCK_WORDS:
            yield pa.concat_arrays(held)
            held, size = [], 0
    if size:
        yield pa.concat_arrays(held)


def count_meetings(texts: DataFrame, tokens: str, window: int) -> DataFrame:
    """``word``, ``near`` (the later of the two in byte order) and how often they ``met`` within ``window`` words."""
    def counted(batches):
        for lists in _blocks(batches):
            coded = lists.flatten().dictionary_encode()
            order = pc.sort_indices(coded.dictionary)
            words, place = coded.dictionary.take(order), np.empty(len(order), "i8")
            place[order.to_numpy()] = np.arange(len(order))
            ids = place[coded.indices.to_numpy()]
            text = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            keys = []
            for apart in range(1, window + 1):
                a, b = ids[:-apart], ids[apart:]
                met = (text[:-apart] == text[apart:]) & (a != b)
                keys.append(np.minimum(a, b)[met] * len(words) + np.maximum(a, b)[met])
            pairs, times = np.unique(np.concatenate(keys), return_counts=True)
            for at in range(0, len(pairs), PASSED_ON):
                first, second = np.divmod(pairs[at:at + PASSED_ON], len(words))
                yield pa.RecordBatch.from_arrays(
                    [words.take(pa.array(first)), words.take(pa.array(second)), pa.array(times[at:at + PASSED_ON], pa.int64())],
                    ["word", "near", "met"])

    blocks = texts.select(tokens).mapInArrow(counted, "word string, near string, met long")
    return blocks.groupBy("word", "near").agg(F.sum("met").alias("met"))


def learn_vectors(texts: DataFrame, tokens: str = "tokens", width: int = 50, min_count: int = 5,
                  window: int = 5) -> DataFrame:
    """One row (word, vector) per token that occurs at least ``min_count`` times.

    ``tokens`` is an array of words; ``window`` words on either side count as
    near.  Vectors have length sqrt(``width``), or are zero for a word that never
    stands near another oftener than by chance.
    """
    texts = keep(texts.select(tokens), "word-lists")
    words = keep(texts.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= min_count), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    known = (count_meetings(texts, tokens, window)
             .join(words.select(F.col("word").alias("near"), F.col("n").alias("n_near")), "near")
             .join(words, "word"))
    by_chance = F.col("n") * F.col("n_near") * (2.0 * window / max(total, 1))
    weighted = (known.withColumn("weight", F.log(F.col("met") / by_chance)).where(F.col("weight") > 0)
                .select("weight", F.expr("inline(array(struct(word, near), struct(near AS word, word AS near)))")))
    sums = weighted.groupBy("word").agg(*[
        F.expr(f"sum(IF(getbit(xxhash64(near, {i // 64}), {i % 64}) = 1, weight, -weight)) AS _s{i}")
        for i in range(width)])
    parts = F.array(*[F.coalesce(f"_s{i}", F.lit(0.0)) for i in range(width)])
    length = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x) / width)
    return (words.select("word").join(sums, "word", "left").select("word", parts.alias("parts"))
            .withColumn("length", length)
            .select("word", F.transform("parts", lambda x: F.coalesce(F.try_divide(x, F.col("length")), F.lit(0.0)))
                    .cast("array<float>").alias("vector")))
