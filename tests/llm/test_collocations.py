"""Collocations against a plain count of everything."""

import re
from collections import Counter

import numpy as np
import pytest

from topicvote.llm import collocations


def _expected(docs, fewest, most):
    counts = {}
    for _, text, lang in docs:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= fewest}
        scored = []
        for phrase, a in frequent.items():
            inside = any(100 * b >= 80 * a and len(p) > len(phrase) and any(
                p[i:i + len(phrase)] == phrase for i in range(len(p))) for p, b in frequent.items())
            if not inside:
                cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, n, -s)
                 for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts with set phrases, common words, odd white space and signs, in three languages."""
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(60)] + ["Été", "\x1c", "a-b", "…"])
    phrases = ["New York City", "by and large", "Knock KNOCK knock knock", "as far as w1"]
    rows = [(0, None, None), (1, "", "en"), (1, "", "en"), (None, "one\ttwo. three,four", "en"), (2, "a" * 5000, "fr")]
    for i in range(600):
        text = list(words[(rng.pareto(1, 40) * 4).astype(int) % len(words)])
        for _ in range(3):
            text.insert(int(rng.integers(40)), phrases[int(rng.integers(4))])
        text.insert(int(rng.integers(40)), str(rng.choice([". ", ",", "\n", "\r", " ! "])))
        rows.append((i, " ".join(text), [None, "en", "en", "en", "fr", "und"][i % 6]))
    return rows


@pytest.mark.parametrize("sample,size", [(4, 8 << 20), (300, 5000)])
def test_collocations_equal_a_plain_count(spark, docs, monkeypatch, sample, size):
    """A tiny sample misses most phrases, so that further passes must find them."""
    monkeypatch.setattr(collocations, "SAMPLE", sample)
    monkeypatch.setattr(collocations, "COUNTED_BYTES", size)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, phrase string")
    for most in (2000, 7):
        found = collocations.collocations(frame.repartition(4), 30, most=most)
        assert sorted(map(tuple, found.collect())) == _expected(docs, 30, most)


def test_full_table_of_bits_changes_nothing(spark, docs, monkeypatch):
    full = np.full(collocations.BITS // 8, 255, "u1")
    monkeypatch.setattr(collocations, "_bit_table", lambda phrases: full)
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    assert sorted(map(tuple, collocations.collocations(frame, 30).collect())) == _expected(docs, 30, 2000)


def test_no_documents(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").limit(0)
    assert collocations.collocations(frame).collect() == []
