"""BPE encoding by forced boundaries, and decoding.

A BPE merge only ever produces vocabulary tokens.  Two neighbouring characters
that occur together inside no token can therefore never end up in one token,
and a text may be cut between them: the fragments are encoded one by one and
their ids joined, with the same result as for the whole text.  Fragments repeat
far more often than texts do, so each worker keeps the ids of those it has seen.

The first cuts are those that pre-tokenization always makes: before white space
and between kinds of characters, as found by asking the tokenizer about pairs of
them.  What is left is cut wherever the byte pair at the boundary is in no token
of the vocabulary.  The left part of such a cut is not the end of a word, so the
same merges without the end-of-word mark encode it.

Words with characters whose case, normal form or place in a contraction or a
special token depends on their neighbours go through the whole tokenizer, and
so do all texts if a tokenizer's cuts depend on more than two characters.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import islice, product

#: Words, and parts of words, kept per worker process (about 200 bytes each).
#: What a full cache drops costs time and never changes a result.
CACHE_WORDS = 200_000

#: Characters up to which looking for cuts inside a part costs more than it saves.
SHORT_PART = 40

#: Letters and symbols that normalisation treats one by one.  The apostrophe
#: (contractions such as 's), < and | (special tokens) are left out.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_OTHERS = "0123456789!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
_CAPITALS = _LETTERS.upper().replace("SS", "")
#: White space as tokenizers know it, which leaves out four control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_WITH_SPACE = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")


class FragmentEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        #: Whether texts are cut at all.
        self.cuts_words = spec["model"]["type"] == "BPE" and self.tokenizer.pre_tokenizer is not None \
            and self._find_cuts(spec["model"]["end_of_word_suffix"] or "")
        if self.cuts_words:
            self._word_end = self.tokenizer.model
            spec["model"]["end_of_word_suffix"] = None
            self._word_inside = Tokenizer.from_str(json.dumps(spec)).model
        self._id_bytes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        # Special tokens are found, and accents (U+0300 to U+033F) joined to letters, before letters are lowered.
        self._keeps_case = [b"\xcc", *(t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values())]
        self._words: dict[bytes, bytes] = {}
        self._older_words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}
        self._older_parts: dict[str, bytes] = {}

    def _find_cuts(self, word_end: str) -> bool:
        """Learn where texts may be cut; false if two neighbouring characters do not decide it."""
        def pieces(text: str) -> list[str]:
            return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self._lowers = normal("A") == "a"
        plain = _LETTERS + _OTHERS + ("" if self._lowers else _CAPITALS)
        if normal(plain) != plain or any(pieces(c + s)[:1] != pieces(c) for c in plain for s in " \t\n\r"):
            return False
        self._as_bytes = str.maketrans({c: "".join(pieces(c)) for c in plain + " "})
        self._keeps_space = bool(pieces(" "))

        # Characters that stay together with the same others; a run of them, or each alone, is a part.
        kinds: dict[str, str] = {}
        for a in plain:
            together = "".join(b for b in plain if len(pieces(a + b)) == 1)
            kinds[together] = kinds.get(together, "") + a
        if any(together not in ("", members) for together, members in kinds.items()):
            return False
        runs = "|".join(f"[{re.escape(members)}]{'+' if together else ''}" for together, members in kinds.items())
        #: Whether a word of letters is always one part.
        self._letters_join = self._lowers and any(together and set(_LETTERS[:26]) <= set(together) for together in kinds)
        space = " ?" if self._keeps_space else ""
        self._part = re.compile(f"{space}(?:{runs})")
        self._plain = re.compile(f"{space}[{re.escape(plain + _CAPITALS)}]+")
        for sample in product(["", " "], *[[members[0] for members in kinds.values()]] * 4):
            text = "".join(sample)
            if [p.translate(self._as_bytes) for p in self._part.findall(text)] != pieces(text):
                return False

        tokens = (t.removesuffix(word_end) for t in self.tokenizer.get_vocab())
        joined = {t[i:i + 2] for t in tokens for i in range(len(t) - 1)}
        table = self._as_bytes
        self._apart = {(a, b) for members in kinds.values() for a in members for b in members
                       if table[ord(a)][-1] + table[ord(b)][0] not in joined}
        return True

    def _whole(self, texts: list[str]) -> list[bytes]:
        """Ids by the tokenizer's full pipeline."""
        import numpy as np

        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part_ids(self, part: str) -> bytes:
        """Ids of a part that pre-tokenization keeps together, cut where no token joins two bytes."""
        apart, table, start, found = self._apart, self._as_bytes, 0, []
        if len(part) <= SHORT_PART:
            as_bytes = part if part.isascii() and part[0] != " " else part.translate(table)
            return b"".join([self._id_bytes[t.id] for t in self._word_end.tokenize(as_bytes)])
        if not apart.isdisjoint(zip(part, part[1:])):
            for end, pair in enumerate(zip(part, part[1:]), 1):
                if pair in apart:
                    found += self._word_inside.tokenize(part[start:end].translate(table))
                    start = end
        found += self._word_end.tokenize(part[start:].translate(table))
        return b"".join([self._id_bytes[t.id] for t in found])

    def _learn(self, unseen: set[bytes]) -> None:
        """Add the ids of unseen words to the cache."""
        if len(self._parts) > CACHE_WORDS // 2:
            self._older_parts, self._parts = self._parts, {}
        words, parts, older, older_words = self._words, self._parts, self._older_parts, self._older_words
        other = []
        for key in unseen:
            known = older_words.get(key)
            if known is not None:
                words[key] = known
                continue
            word = key.decode()
            if self._letters_join and key.isalpha():          # A to Z only
                word = word.lower()
                found = parts.get(word)
                if found is None:
                    found = parts[word] = older.get(word) or self._part_ids(word)
                words[key] = found
                continue
            if not self._plain.fullmatch(word):
                other.append(key)
                continue
            ids = []
            for part in self._part.findall(word.lower() if self._lowers else word):
                found = parts.get(part)
                if found is None:
                    found = parts[part] = older.get(part) or self._part_ids(part)
                ids.append(found)
            words[key] = ids[0] if len(ids) == 1 else b"".join(ids)
        if other:
            words.update(zip(other, self._whole([w.decode() for w in other])))

    def _split(self, text: str) -> list[bytes]:
        """The words of a text, with the same ids as the text."""
        if self._keeps_space:
            return [w.encode() for w in _WITH_SPACE.findall(text)]
        data = text.encode()
        if self._lowers:
            lower = data.lower()                              # A to Z only
            if not any(part in lower for part in self._keeps_case):
                data = lower
        return data.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text counts as the empty one."""
        if not self.cuts_words:
            return self._whole([t or "" for t in texts])
        if len(self._words) > CACHE_WORDS:
            # Frequent words are met, and so learned, before rare ones.
            self._older_words, self._words = dict(islice(self._words.items(), CACHE_WORDS)), {}
        seen, out = self._words, []
        for text in texts:
            words = self._split(text) if text else []
            unseen = set(words).difference(seen)
            if unseen:
                self._learn(unseen)
            out.append(b"".join(map(seen.__getitem__, words)))
        return out

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each row of ids, special tokens included."""
        import numpy as np

        return [self.tokenizer.decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False)
                for i in ids]


@lru_cache(maxsize=2)
def encoder(path: str) -> FragmentEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return FragmentEncoder(path)
