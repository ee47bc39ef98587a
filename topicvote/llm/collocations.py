"""Phrases whose words belong together, by exact counts of a whole collection.

A phrase can only be frequent if the phrases one word shorter inside it are.
Toivonen's way needs few passes to use that.  Phrases that look frequent in a
sample of the documents are proposed.  One pass over all documents then counts
these and their negative border: phrases not proposed although both shorter
phrases inside them are.  If phrases of the border turn out frequent, the sample
missed something.  Any frequent phrase not counted yet contains one of those,
so a further pass counts all phrases that do, and nothing is missing.  The
sample decides how much that pass has to do, never the result.

Proposals reach the tasks as a bit table of fixed size.  Two phrases that share
a bit only cause a needless count, however full the table gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicvote.llm.tables import keep

#: Words of the longest phrase.
LONGEST = 4
#: One in so many documents is in the sample.
SAMPLE = 8
#: Bits of the table of known phrases (16 MB), and text that a task counts together.
BITS, COUNTED_BYTES = 1 << 27, 8 << 20

#: A-Z to lower case, tabs to spaces, and characters that end a piece to line breaks.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_CHARACTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(_ENDS))


def pieces(text: str | None) -> bytes:
    """A whole text in lower case, with ``b" . "`` (no word can be a point) after each piece."""
    raw = text.encode("utf-8", "replace").translate(_CHARACTERS) if text else b""
    return raw.replace(b"\n", b" . ") + b" . "


def _bit(table, slots):
    import numpy as np

    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype("u1") & 1).astype(bool)


def _distinct(keys):
    """Where each distinct key is found, and how often."""
    import numpy as np

    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return order[starts], np.diff(starts, append=len(keys))


class Windows:
    """All phrases in the joined ``pieces`` of one language's texts, length by length."""

    def __init__(self, lang: str, joined: bytes):
        import numpy as np
        import pyarrow as pa
        import xxhash

        # Each word with the space after it; more spaces give empty ones.
        ends = np.flatnonzero(np.frombuffer(joined, "u1") == 32) + 1
        offsets = np.concatenate([[0], ends]).astype("i4")
        coded = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
        coded = coded.dictionary_encode()
        words = [w[:-1] for w in coded.dictionary.to_pylist()]
        ids = coded.indices.to_numpy()
        self.ids = ids[np.array([w != b"" for w in words])[ids]].astype("i8")
        self.words, self._end = pa.array(words, pa.binary()).cast(pa.string()), words.index(b".")
        seed = xxhash.xxh32_intdigest(lang)
        self._hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], "u8")[self.ids]

    def __iter__(self):
        """For each length: which windows lie within a piece, and the bit of each window."""
        import numpy as np

        within, hashed = self.ids != self._end, self._hashes
        inside = within
        for length in range(1, LONGEST + 1):
            if length > 1:
                inside = inside[:-1] & within[length - 1:]
                hashed = ((hashed[:-1] ^ hashed[:-1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
                          + self._hashes[length - 1:])
            yield length, inside, (hashed ^ hashed >> np.uint64(32)) & np.uint64(BITS - 1)

    def count(self, at, length: int):
        """The distinct phrases of ``length`` words that start at ``at``, and how often each does."""
        import numpy as np
        import pyarrow.compute as pc

        key = most = 0
        for more in range(length):
            if most * len(self.words) >= 1 << 63:      # number the phrases so far, then go on
                key, most = np.unique(key, return_inverse=True)[1], len(key)
            key, most = key * len(self.words) + self.ids[at + more], max(1, most) * len(self.words)
        first, n = _distinct(key)
        return pc.binary_join_element_wise(*(self.words.take(self.ids[at[first] + i]) for i in range(length)), " "), n


def count_bits(windows: Windows):
    """How many phrases have each bit, a length at a time.  The longest need no proposal."""
    import numpy as np

    for length, inside, slots in windows:
        if length < LONGEST:
            slots = np.sort(slots[inside].astype("i8"))
            starts = np.flatnonzero(np.diff(slots, prepend=-1))
            yield {"slot": slots[starts], "n": np.diff(starts, append=len(slots))}


def count_phrases(lang: str, windows: Windows, known, missed=None):
    """``lang``, ``phrase`` and ``n`` of the phrases whose shorter parts are in the bit table ``known``.

    An empty phrase counts all words.  With ``missed``, only the other phrases
    count, and of these those that contain a phrase of that table.
    """
    import numpy as np

    if missed is None:
        yield {"lang": [lang], "phrase": [""], "n": [np.count_nonzero(windows.ids != windows._end)]}
    parts = holds = None
    for length, inside, slots in windows:
        wanted = parts = inside if parts is None else inside & parts[:-1] & parts[1:]
        if missed is not None:
            found = _bit(missed, slots)
            holds = found if holds is None else found | holds[:-1] | holds[1:]
            wanted = inside & holds & ~parts
        at = np.flatnonzero(wanted)
        if len(at):
            phrases, n = windows.count(at, length)
            yield {"lang": [lang] * len(n), "phrase": phrases, "n": n}
        # A longer phrase needs both the one that starts it and the one that ends it.
        parts = _bit(known, slots)


def _count(docs: DataFrame, schema: str, rows) -> DataFrame:
    """What ``rows`` makes of the windows of each language, for all ``docs``."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def counted(batches):
        import pyarrow as pa

        waiting, size = {}, 0

        def done():
            for lang, texts in waiting.items():
                for columns in rows(lang, Windows(lang, b"".join(texts))):
                    yield pa.RecordBatch.from_pydict(columns, types)
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = pieces(text)
                waiting.setdefault(lang, []).append(found)
                size += len(found)
                if size >= COUNTED_BYTES:
                    yield from done()
                    size = 0
        yield from done()

    return docs.select("lang", "text").mapInArrow(counted, schema)


def propose(docs: DataFrame, fewest: int):
    """The bit table of all phrases of a sample that have ``fewest`` occurrences there."""
    counts = _count(docs, "slot long, n long", lambda lang, windows: count_bits(windows))
    return _bit_table(counts.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def phrase_counts(docs: DataFrame, fewest: int, known, missed=None) -> DataFrame:
    """Phrases found ``fewest`` times in all ``docs``: one pass, summed within tasks first.

    Each has its number of ``words``, its ``slot`` in a bit table and whether it
    is ``known`` there.
    """
    tables = docs.sparkSession.sparkContext.broadcast((known, missed))
    schema = "lang string, phrase string, n long"
    totals = (_count(docs, schema, lambda lang, windows: count_phrases(lang, windows, *tables.value))
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= fewest) | (F.col("phrase") == "")))

    def described(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            langs, phrases = (np.array(batch.column(c).to_pylist(), object) for c in ("lang", "phrase"))
            words = np.array([p.count(" ") + 1 if p else 0 for p in phrases], "i4")
            slots = np.zeros(len(phrases), "u8")
            for lang in set(langs):
                own = np.flatnonzero(langs == lang)
                # Every phrase is a piece, so it starts after the words and ends of those before it.
                starts = np.cumsum(words[own] + 1) - words[own] - 1
                for length, _, found in Windows(lang, "".join(f"{p} . " for p in phrases[own]).encode()):
                    some = words[own] == length
                    slots[own[some]] = found[starts[some]]
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("lang", "phrase", "n")}, "words": words,
                                              "slot": slots.astype("i8"), "known": _bit(tables.value[0], slots)})

    return keep(totals.mapInArrow(described, f"{schema}, words int, slot long, known boolean"), "phrase-counts")


def _bit_table(phrases: DataFrame):
    """A table with the bits of the phrases' slots; its size is fixed."""
    import numpy as np

    table = np.zeros(BITS // 8, "u1")
    place = F.col("slot") + 1
    pieces = phrases.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()
    for piece in pieces:
        bits = np.frombuffer(piece["bits"], "u1")
        start = (piece["piece"] - 1) * len(bits)
        table[start:start + len(bits)] |= bits
    return table


def frequent_phrases(docs: DataFrame, fewest: int, sample: Column) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words that occur ``fewest`` times, and each language's number of words.

    ``docs`` has ``lang`` and ``text``; ``sample`` picks about one in ``SAMPLE``
    documents.
    """
    known = propose(docs.where(sample), max(2, fewest // (2 * SAMPLE)))
    every = phrase_counts(docs, fewest, known)
    missed = every.where(~F.col("known") & F.col("words").between(1, LONGEST - 1))
    if not missed.isEmpty():
        every = every.unionByName(phrase_counts(docs, fewest, known, _bit_table(missed)))
    totals = every.where("words = 0").select("lang", F.col("n").alias("total"))
    return every.where("words > 0").select("lang", "words", "phrase", "n"), totals


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, fewest: int = 30, inside_percent: int = 80, scale: int = 2_000_000,
                 most: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``most`` strongest phrases of two to four words.

    A phrase's score is ``scale * a / (l + r)``, rounded down: ``a`` its own
    count, ``l`` and ``r`` those of the parts before and after the cut that
    gives the lowest score (the first such cut).  Phrases found ``fewest`` times
    count, except those that lie inside a longer such phrase with at least
    ``inside_percent`` of their count.  ``n`` is the language's number of words,
    and ``rank`` goes by score, count and phrase.

    A null language is called ``und``; null texts are empty.  Repeated rows
    count each time, null ids like others.  An empty table gives no rows.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    sample = F.pmod(F.xxhash64(id_col, text_col), F.lit(SAMPLE)) == 0
    docs = docs.select(lang.alias("lang"), F.col(text_col).alias("text"), sample.alias("sampled"))
    frequent, totals = frequent_phrases(docs, fewest, F.col("sampled"))
    phrases = frequent.where("words > 1")

    # Every place where a phrase can be cut, with the counts of both parts.
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "words", "phrase", "k", F.col("n").alias("a"), _part(F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.withColumn("score", F.expr(
        f"CAST((CAST({scale} AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0))) DIV (CAST(l AS DECIMAL(20,0)) + r) AS LONG)"))
    lowest = scored.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Shorter phrases inside longer ones, each with the count of the most frequent longer one.
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part(start, size))))
    longer = (phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(inside_percent) * F.col("a")))
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (rows.withColumn("rank", place.cast("long")).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
