"""Token ids of texts by a public tokenizer file, with repeated words looked up instead of encoded again."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Pre-tokenizers that never join text across a blank. For files with one of them, ids of a text are
#: the ids of its words in a row. "keep": a blank belongs to the word after it; "drop": blanks vanish.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
BLANKS_KEPT = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
BLANKS_DROPPED = {"type": "Split", "behavior": "Removed", "invert": True,
                  "pattern": {"Regex": CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The file's text. The driver reads it and hands it to the tasks, so executors need no copy."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_alphabet() -> dict[int, str]:
    """Byte-level vocabularies spell each byte as a printable character: itself, or the next free one from 256."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(other)}


def _latin(kind: str) -> str:
    """Characters below 256 of a general category, for a regular expression's class."""
    return "".join(re.escape(chr(c)) for c in range(33, 256) if unicodedata.category(chr(c))[0] == kind)


class WordEncoder(dict):
    """Encodes whole texts exactly as the tokenizer does, as little-endian unsigned 32-bit ids.

    A word seen lately is taken from this dictionary, which holds at most
    ``2 * remember`` words in two generations, some 150 bytes each. Texts with unusual white space,
    and files whose pre-tokenizer may look across blanks, go to the tokenizer whole.
    """

    def __init__(self, definition: str, remember: int = 200_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remember, self.older = remember, {}
        spec = json.loads(definition)
        pre, normalizer = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
        plain_model = not spec["model"].get("dropout") and not spec.get("post_processor")
        added = spec.get("added_tokens") or []
        plain = plain_model and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
        self.kept = plain and pre == BLANKS_KEPT and normalizer is None
        steps = [n.get("type") for n in (normalizer or {}).get("normalizers", [])]
        self.dropped = (plain and pre.get("type") == "Sequence" and pre["pretokenizers"][0] == BLANKS_DROPPED
                        and steps == ["NFC", "Replace", "Lowercase"])
        self.marks = re.compile("|".join(re.escape(t["content"][0]) for t in added) or r"\Z.").search
        letters, numbers = _latin("L"), _latin("N")
        blank, digit = (" ?", f"[{numbers}]+") if self.kept else ("", f"[{numbers}]")
        self.pieces = re.compile(f"{CONTRACTIONS}|{blank}[{letters}]+|{blank}{digit}|{blank}[^\\s{letters}{numbers}]+").findall
        self.western = re.compile(" ?[!-~¡-¬®-ÿ]+").fullmatch
        self.alphabet = _byte_alphabet()
        self.blank = self.alphabet[32]
        self.part = lru_cache(50_000)(self._piece)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._word(word)
        if len(self) >= self.remember:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if word[:1] == "\n":  # a line break before a word is a token of its own
            return self["\n"] + self._text(word[1:]) if len(word) > 1 else self.whole(word)
        return self._text(word if self.dropped else " " + word)

    def _text(self, text: str) -> bytes:
        """Ids of one word, with the blank before it if that counts. Western words skip the whole-text steps."""
        if not self.western(text) or self.marks(text):
            return self.whole(text)
        pieces = self.pieces(text.lower() if self.dropped else text)
        if len(pieces) == 1:
            return self._piece(pieces[0])
        # Often a word seen before, and a comma or full stop.
        known = self.get(pieces[0].lstrip(" ")) if self.dropped or text[0] == " " else None
        return (known or self.part(pieces[0])) + b"".join(map(self.part, pieces[1:]))

    def _piece(self, piece: str) -> bytes:
        spelled = piece.replace(" ", self.blank) if piece.isascii() else piece.encode().decode("latin-1").translate(self.alphabet)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def whole(self, text: str) -> bytes:
        """The tokenizer's own ids of a text."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        flat = text.replace("\n", " ")
        if (not (self.kept or self.dropped) or not flat or "  " in flat or flat[0] == " " or flat[-1] == " "
                or not flat.isprintable()):
            return self.whole(text)
        if self.dropped:
            return b"".join(map(self.__getitem__, flat.split(" ")))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._text(first) + b"".join(map(self.__getitem__, rest))


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer; later tasks in the same worker find its words."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]
