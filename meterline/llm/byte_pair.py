"""Byte-pair token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken

VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer cuts a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids one worker process remembers before it starts afresh.
CACHE_WORDS = 200_000

# A single space between two visible characters always begins a new piece, so
# a text can be cut there without changing its ids.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_NEXT_TO_SPACE = re.compile(r"\s\s|^ | $")
# White space as PIECES means it. Runs this long are merged apart from the
# pattern, whose search would run out of stack on them.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class _WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = array("I", self.encode(word)).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


class Encoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary = tokenizer["model"]["vocab"]
        added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        # The file writes each byte as a printable character: visible Latin-1
        # characters stand for themselves, the others follow from code 256 on.
        seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(seen)]
        byte_of = {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(rest)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        encoding = tiktoken.Encoding("byte_pair", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._ids = _WordIds(encoding.encode_ordinary)
        self._one_piece = encoding._encode_single_piece
        self._added = {token: array("I", [i]).tobytes() for token, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self._at_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null is empty.

        The vocabulary's added tokens have one id each wherever they stand.
        """
        between = self._at_added.split(text or "")
        if len(between) == 1:
            return self._encode_words(between[0])
        return b"".join([self._added[t] if k % 2 else self._encode_words(t) for k, t in enumerate(between)])

    def _encode_words(self, text: str) -> bytes:
        done, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last space of a run belongs to the word after it.
            end = run.end() - (run.end() < len(text))
            done += [self._encode_short_spaces(text[at : run.start()]), self._encode_piece(text[run.start() : end])]
            at = end
        return b"".join([*done, self._encode_short_spaces(text[at:])])

    def _encode_piece(self, piece: str) -> bytes:
        return array("I", self._one_piece(piece)).tobytes()

    def _encode_short_spaces(self, text: str) -> bytes:
        if not text:
            return b""
        get = self._ids.__getitem__
        words = text.split(" ") if not _NEXT_TO_SPACE.search(text) else _CUT.split(text)
        return get(words[0]) + b"".join([get(" " + w) for w in words[1:]])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)
