"""Token operators against the tokenizer libraries, and file round trips."""

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicvote.llm import bpe, fragments, packing, token_counts, token_files
from topicvote.llm.fragments import FragmentEncoder

ODD_TEXTS = [
    None, "", " ", "plain words here", "It's 'REX and won't, x''s *'re*", "a<|endoftext|>b <|startoftext|>",
    "É é a≠b a≠b", "\u0085 x y", "QXZqj jq's zzxqj***zqx", "İstanbul ΑΣ ΑΣ.", "日本語 " * 40,
    "tab\tline\r\nbreak", "0641917ea4e9feb9", "word " * 5000, "plain words here"]


@pytest.fixture(scope="module")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows: repeated texts, a null id, and a column whose name clashes with a result.
    rows = [(i if i != 3 else None, t, "kept") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_equal_whole_texts(name):
    encoder = FragmentEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS)):
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert encoder.decode([ids]) == [encoder.tokenizer.decode(want, skip_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cuts_between_bytes_that_no_token_joins(name):
    encoder = FragmentEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert encoder.cuts_words and len(encoder._apart) > 1000
    # Made-up strings of characters that interact: spaces of several kinds, capitals, contractions, marks.
    rng = random.Random(3)
    texts = ["".join(rng.choices("abqxzZ é19!-~'s<|\n\t  \u00a0\x1c字ß.\u0301", k=rng.randint(0, 30))) for _ in range(5000)]
    texts += [a * n + b for a, b in sorted(encoder._apart)[::7] for n in (1, 50)]
    # Accents that join small letters only, and special tokens in capitals.
    texts += ["J\u030c H\u0331 T\u0308 W\u030a", "<|ENDOFTEXT|> A<|EndOfText|>B", "Words AND wOrds"]
    for text, ids in zip(texts, encoder.encode(texts)):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)


def test_frequent_words_outlast_a_full_cache(monkeypatch, word_bpe):
    monkeypatch.setattr(fragments, "CACHE_WORDS", 2)
    encoder, learned = FragmentEncoder(word_bpe), []
    first = encoder.encode(["often", "often rare", "other", "more", "words"])[0]
    monkeypatch.setattr(encoder, "_part_ids", lambda part: learned.append(part) or b"")
    assert encoder.encode(["Often"]) == [first] and not learned


def test_token_files_round_trip(spark, docs, word_bpe, tmp_path):
    store = token_files.write(docs, F.concat(bpe.encode("text", word_bpe), F.unhex(F.lit("02000000"))), str(tmp_path))
    rows = sorted(store.documents().collect(), key=lambda r: r["start"])
    encoder = FragmentEncoder(word_bpe)
    texts = {None if i == 3 else i: t for i, t in enumerate(ODD_TEXTS)}
    start = 0
    assert [r["doc_id"] for r in rows] == [None, *sorted(k for k in texts if k is not None)]
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == start and ids[-1] == 2
        assert ids[:-1] == np.frombuffer(encoder.encode([texts[row["doc_id"]]])[0], "<u4").tolist()
        start += len(ids)
    some = store.documents([5, 13]).collect()
    assert {r["doc_id"]: bytes(r["ids"]) for r in some} == {
        r["doc_id"]: bytes(r["ids"]) for r in rows if r["doc_id"] in (5, 13)}
    assert token_files.write(docs.limit(0), F.lit(b""), str(tmp_path / "none")).documents().count() == 0


def test_damaged_frame_is_reported(tmp_path):
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink)
    for i in range(3):
        writer.add(i, np.arange(200_000, dtype="<u4").tobytes())
    writer.close()
    data = bytearray(sink.getvalue())

    class Source(io.BytesIO):
        def size(self):
            return len(data)

    assert len(list(token_files.TokenFileReader(Source(bytes(data))).frames([1]))) == 1
    data[500] ^= 255
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(Source(bytes(data))).frames([0]))


def test_counts_come_from_the_cache(spark, docs, tmp_path):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    cache = str(tmp_path / "cache")

    def counted(rows):
        return sorted(((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in
                       token_counts.count_tokens(rows, path, cache).collect()), key=str)

    want = sorted(((None if i == 3 else i, len((t or "").encode()), len(pieces.encode(t or "")))
                   for i, t in enumerate(ODD_TEXTS)), key=str)
    assert counted(docs) == want
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in ODD_TEXTS})
    assert counted(docs) == want and spark.read.parquet(cache).count() == stored.count()
    assert counted(docs.limit(0)) == []


def test_packing_is_tight_and_gapless(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 4000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, length long")
    packed = packing.pack(pieces, 100, ["id"]).toPandas().sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id").length.cumsum() - packed.length
    assert (before == packed.offset).all() and packed.groupby("sequence_id").length.sum().max() <= 100
    assert sorted(packed.id) == list(range(4000))
    assert packed.sequence_id.nunique() <= 1.03 * -(-lengths.sum() // 100)
    assert packing.pack(pieces.limit(0), 100, ["id"]).count() == 0


def test_only_long_documents_are_cut(spark):
    docs = spark.createDataFrame([(1, 3), (2, 8), (3, 9), (4, 0)], "doc_id long, n int")
    ids = F.expr("unhex(repeat('01000000', n))")
    got = {(r["doc_id"], r["piece"], r["start"], r["length"]) for r in packing.cut(docs, ids, 8).collect()}
    assert got == {(1, 0, 0, 3), (2, 0, 0, 8), (3, 0, 0, 8), (3, 1, 8, 1)}
