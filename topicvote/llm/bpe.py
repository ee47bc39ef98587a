"""Token ids of texts, and texts of token ids, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicvote.llm.fragments import encoder


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """The ids of each text as little-endian unsigned 32-bit integers (binary).

    The ids are those the tokenizers library gives without added special
    tokens, truncation or padding.  A null text counts as the empty one and has
    no ids.  Texts may be of any length; a batch holds the ids of its own rows.
    """
    @F.arrow_udf("binary")
    def ids(texts):
        import pyarrow as pa

        return pa.array(encoder(tokenizer_path).encode(texts.to_pylist()), pa.binary())

    return ids(text)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """The text of each row of ids, special tokens included; null ids give null."""
    @F.arrow_udf("string")
    def texts(rows):
        import pyarrow as pa

        rows = rows.to_pylist()
        found = iter(encoder(tokenizer_path).decode([r for r in rows if r is not None]))
        return pa.array([None if r is None else next(found) for r in rows], pa.string())

    return texts(ids)
