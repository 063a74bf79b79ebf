"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

A byte-pair encoding ends every prefix of a word in exactly one token. That
token is the suffix of the prefix that is compatible with the last token of
what stands before it, where two tokens are compatible if encoding their
joined text gives the two of them back. So one pass over a word finds the last
token of each prefix, and following these back from the end gives the ids.

* An automaton over the vocabulary lists the tokens that end at each position.
* Compatibility is decided from the merge ranks along the edge where the two
  tokens meet, and remembered per pair.
* Texts repeat their words, so the ids of each blank-separated piece are
  remembered as well, up to a fixed number of pieces per worker.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterline.llm.batches import Remembered, add_columns

REMEMBERED_PIECES = 400_000
REMEMBERED_PAIRS = 2_000_000
_FINAL = 0x1000  # moves the last letter of a word to letters of their own
_NEVER = float("inf")
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")


class PrefixEncoder:
    """Encodes words of one vocabulary; ``spec`` is the JSON text of a tokenizer file."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in (
                "dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-pair vocabularies without dropout, unknown token or fallback")
        self._suffix = model.get("end_of_word_suffix") or ""
        ids = model["vocab"]
        self._merges: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, both = ids[left], ids[right], ids[left + right]
            self._merges[a, b] = rank
            self._made.setdefault(both, (a, b, rank))
        self._automaton = ahocorasick.Automaton()
        self._size: dict[int, int] = {}
        for text, token in ids.items():
            key = self._key(text)
            self._size[token] = len(key)
            if self._stands(token):
                self._automaton.add_word(key, (token, len(key)))
        self._automaton.make_automaton()
        self._edges: dict[tuple[int, bool], list[tuple[int, int, float]]] = {}
        self._fit: dict[tuple[int, int], bool] = {}

    def _key(self, token: str) -> str:
        if self._suffix and token.endswith(self._suffix) and len(token) > len(self._suffix):
            return self._closed(token[:-len(self._suffix)])
        return token

    def _closed(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _FINAL) if self._suffix else word

    def _stands(self, token: int) -> bool:
        """Whether a token is one letter or can come out of merges at all."""
        return self._size[token] == 1 or token in self._made

    def _edge(self, token: int, right: bool) -> list[tuple[int, int, float]]:
        """(piece, rank that made it, rank that used it up) for the pieces seen at one edge of a token."""
        if (token, right) not in self._edges:
            pieces, used, piece = [], _NEVER, token
            while piece in self._made:
                made = self._made[piece]
                pieces.append((piece, made[2], used))
                piece, used = made[int(right)], made[2]
            self._edges[token, right] = [*pieces, (piece, -1, used)]
        return self._edges[token, right]

    def _compatible(self, first: int, second: int) -> bool:
        """Whether no merge crosses from ``first`` into ``second`` before both are complete."""
        for x, x_made, x_used in self._edge(first, True):
            for y, y_made, y_used in self._edge(second, False):
                rank = self._merges.get((x, y))
                # both pieces exist at once, and their merge comes before either is used up;
                # of equal merges the leftmost goes first
                if rank is not None and x_made < y_used and y_made < x_used and rank < x_used and rank <= y_used:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        """Ids of one non-empty word in the vocabulary's alphabet."""
        last: list[int | None] = [None] * (len(word) + 1)
        fit = self._fit
        for end, (token, size) in self._automaton.iter(self._closed(word)):
            end += 1
            if last[end] is None:
                if size == end:
                    last[end] = token
                    continue
                pair = (last[end - size], token)
                good = fit.get(pair)
                if good is None:
                    if len(fit) >= REMEMBERED_PAIRS:
                        fit.clear()
                    good = fit[pair] = self._compatible(*pair)
                if good:
                    last[end] = token
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= self._size[last[at]]
        return ids[::-1]


class TextCodec:
    """Whole texts to ids and back, for vocabularies whose words never hold white space."""

    def __init__(self, spec: str):
        conf = json.loads(spec)
        tokenizer = Tokenizer.from_str(spec)
        if conf.get("decoder") or conf.get("post_processor") or tokenizer.normalizer is None:
            raise ValueError("only vocabularies with a normalizer and without decoder or post-processor")
        self._normal, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        words = PrefixEncoder(spec)
        self._word = Remembered(lambda w: np.array(words.encode(w), "<u4").tobytes(), REMEMBERED_PIECES)
        self._piece = Remembered(self._encode_piece, REMEMBERED_PIECES)
        self._letters = self._byte_letters(json.dumps(conf["pre_tokenizer"]))
        self._special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in conf["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        names = {i: t for t, i in conf["model"]["vocab"].items()} | {t["id"]: t["content"] for t in conf["added_tokens"]}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]

    def _byte_letters(self, splitting: str) -> dict[int, str]:
        """The letter that stands for each byte, if words are runs of letters spelled in bytes; else nothing."""
        if "ByteLevel" not in splitting or self._normal("A\u00c9") != "a\u00e9" or len(self._split("a\u00e9a.")) != 2:
            return {}
        pairs = [(chr(b), "".join(w for w, _ in self._split(chr(b)))) for b in range(0xdf, 0x100) if chr(b).isalpha()]
        spelled = {ord(k): v for c, word in pairs for k, v in zip(c.encode().decode("latin-1"), word)}
        return spelled | {b: chr(b) for b in range(ord("a"), ord("z") + 1)}

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text between blanks; it may hold special tokens and rarer white space."""
        if not piece:
            return b""
        if self._letters and (plain := _PLAIN.fullmatch(piece)):  # most pieces are one word, with a stop or comma at most
            word, stop = plain.groups()
            return self._word[word.lower().encode().decode("latin-1").translate(self._letters)] + (self._word[stop] if stop else b"")
        parts = self._specials.split(piece) if self._specials else [piece]
        return b"".join(self._special[p] if i % 2 else b"".join(self._word[w] for w, _ in self._split(self._normal(p)))
                        for i, p in enumerate(parts) if p)

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._piece.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        """The token texts of packed ids, special tokens included, joined by blanks."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(spec: str) -> TextCodec:
    """The codec of a tokenizer file's content, made once per worker."""
    return TextCodec(spec)


def encode_and_decode(df: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, ``ids`` and ``decoded`` for each whole text.

    ``spec`` is the content of a tokenizer file, so that tasks need no file of
    their own. ``ids`` holds the token ids as packed little-endian unsigned
    32-bit integers, as ``numpy.frombuffer`` reads them; ``decoded`` is made
    from them alone. A null or blank text has no ids and decodes to an empty
    text. Every row stays, repeats included; columns of these three names are
    replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def start():
        own = codec(shared.value)

        def compute(texts):
            ids = [own.encode(t) if t else b"" for t in texts.to_pylist()]
            return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(map(own.decode, ids), pa.string())]

        return compute

    return add_columns(df, [text], "n_tokens long, ids binary, decoded string", start)
