"""Read a byte-pair vocabulary file and split texts the way its tokenizer does.

A text is cut into pieces that merge independently of each other, so whatever
is worked out for one piece (its token count, its ids) holds wherever the piece
occurs again. :class:`PieceCache` keeps those results within a bounded size.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex

BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# The letters, numbers and white space among the first 256 characters. Texts
# made of these alone are split by the standard library's faster engine.
LATIN_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾", r"\s": "\t-\r \x85\xa0"}


class PieceCache(dict):
    """Results per piece, worked out on first use and forgotten together when too many."""

    def __init__(self, work_out: Callable[[str], object], max_pieces: int = 1_000_000, max_length: int = 64):
        super().__init__()
        self.work_out, self.max_pieces, self.max_length = work_out, max_pieces, max_length

    def __missing__(self, piece: str):
        result = self.work_out(piece)
        if len(piece) <= self.max_length:
            if len(self) >= self.max_pieces:
                self.clear()
            self[piece] = result
        return result


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks, ids and splitting rules of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks: dict[tuple[str, str], int] = {pair: rank for rank, pair in enumerate(merges)}
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens: dict[int, str] = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self._symbols = byte_symbols()
        self._special_pattern = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
        self._normalizes = spec.get("normalizer") is not None
        pattern = _split_pattern(spec)
        self._split = regex.compile(pattern).findall
        for name, members in LATIN_CLASSES.items():
            pattern = pattern.replace(name, members)
        self._split_latin = re.compile(pattern).findall

    def sections(self, text: str) -> list[str]:
        """The text cut at special tokens, which are kept as sections of their own."""
        if any(s in text for s in self.special):
            return [s for s in self._special_pattern.split(text) if s]
        return [text]

    def pieces(self, section: str) -> list[str]:
        """The independently merged pieces of a section without special tokens.

        A vocabulary that normalizes composes and lower-cases characters one by
        one; white space only separates its pieces, so it is left as it is.
        """
        if self._normalizes:
            section = unicodedata.normalize("NFC", section).replace("Σ", "σ").lower()
        try:
            section.encode("latin-1")
        except UnicodeEncodeError:
            return self._split(section)
        return self._split_latin(section)

    def symbols(self, piece: str) -> list[str]:
        """A piece as its initial symbols, one per byte."""
        table = self._symbols
        out = [table[b] for b in piece.encode("utf-8", "surrogatepass")]
        if out:
            out[-1] += self.suffix
        return out


def _split_pattern(spec: dict) -> str:
    parts = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    for part in parts:
        if part["type"] == "Split":
            return part["pattern"]["Regex"]
    return BYTE_LEVEL_PATTERN


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """One shared vocabulary per file and process."""
    return Vocabulary(path)
