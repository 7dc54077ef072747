"""Fast exact encoding with a tokenizer file of the tokenizers library.

Byte-pair merges never cross a space that starts a word, nor the end of a word
before punctuation, so a text can be cut there and its parts encoded one by one.
Most words recur, and their ids are kept, so the library encodes each frequent
word once per Python worker. Texts that hold
a special string of the tokenizer, and all texts of tokenizers with other cutting
rules, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: Parts whose ids a worker keeps, about 200 bytes each, and their greatest length.
KEPT_PARTS, KEPT_CHARS = 800_000, 40

# A space before white space, or at the end, doesn't start a word.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_WORD_SPACE = re.compile(r"(?= \S)")
# Letters, then ASCII punctuation other than an apostrophe and whatever follows it.
# The dotted capital I is left out: in lower case it ends with a combining mark.
_WORD_END = re.compile(r"([^\W\d_İ]+)([!-&(-/:-@\[-^`{-~].*)", re.DOTALL)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PartEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(self._tokenizer.to_str())
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._special = [t["content"] for t in settings["added_tokens"]]
        self._rule = _cutting_rule(settings)
        # Of parts after a space, without it, and of what follows the letters of a part.
        self._kept: dict[str, bytes] = {}
        self._ends: dict[str, bytes] = {}

    def parts(self, text: str) -> tuple[str, list[str]]:
        """The first part of a text, and the others without the space that each starts with."""
        if self._rule is None or any(s in text for s in self._special):
            return text, []
        if self._rule == "start" and _LOOSE_SPACE.search(text):
            first, *others = _WORD_SPACE.split(text)
            if not others or first:
                return first, [p[1:] for p in others]
            return others[0], [p[1:] for p in others[1:]]
        first, *others = text.split(" ")
        return first, others

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, text: str | None) -> bytes:
        """Ids of a text without added special tokens; none for null."""
        if not text:
            return b""
        first, others = self.parts(text)
        ids = list(map(self._kept.get, others))
        if None in ids:
            self._fill(others, ids)
        return b"".join([*self.encode_parts([first]), *ids])

    def _fill(self, parts: list[str], ids: list[bytes | None]) -> None:
        """Put the ids of parts that aren't kept in their places."""
        missing = []
        for i, known in enumerate(ids):
            if known is None:
                cut = _WORD_END.fullmatch(parts[i])
                missing.append((i, *cut.groups()) if cut else (i, parts[i], ""))
        words = {w for _, w, _ in missing if w not in self._kept}
        ends = {e for _, _, e in missing if e not in self._ends}
        new_words = dict(zip(words, self.encode_parts([" " + w for w in words]), strict=True))
        new_ends = dict(zip(ends, self.encode_parts(list(ends)), strict=True))
        for i, word, end in missing:
            own = new_words[word] if word in new_words else self._kept[word]
            ids[i] = own + (new_ends[end] if end in new_ends else self._ends[end])
        if len(self._kept) + len(self._ends) > KEPT_PARTS:
            self._kept.clear()
            self._ends.clear()
        self._kept.update((w, i) for w, i in new_words.items() if len(w) <= KEPT_CHARS)
        self._ends.update((e, i) for e, i in new_ends.items() if len(e) <= KEPT_CHARS)


def _cutting_rule(settings: dict) -> str | None:
    """How spaces part words: "start" a part that keeps its space, "drop" it, or unknown."""
    splitter = settings["pre_tokenizer"] or {}
    if splitter.get("type") == "ByteLevel":
        plain = not settings["normalizer"] and not splitter["add_prefix_space"] and splitter.get("use_regex", True)
        return "start" if plain else None
    first = (splitter.get("pretokenizers") or [{}])[0]
    # Only what the pattern finds is kept, and it finds no white space.
    pattern = first.get("pattern", {}).get("Regex", "")
    kept = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
    return "drop" if kept and pattern.endswith(r"[^\s\p{L}\p{N}]+") and r"\s" not in pattern.replace(r"[^\s", "") else None


@lru_cache(maxsize=2)
def part_encoder(path: str) -> PartEncoder:
    """One encoder per file and Python worker, so its kept parts serve all its tasks."""
    return PartEncoder(path)
