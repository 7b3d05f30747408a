"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from matchcast.llm.rows import plain_text

#: How byte-level BPE cuts a text of Latin-1 characters into pre-tokens; no token spans two of them.
_LETTERS, _NUMBERS, _SPACES = r"A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\xFF", r"0-9\xB2\xB3\xB9\xBC-\xBE", r"\t-\r \x85\xA0"
LATIN_PRE_TOKEN = re.compile(
    rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
#: Bytes that a Python worker may use to remember pre-tokens and pairs; then it starts afresh.
REMEMBERED = 320 << 20
#: Of these, what an entry takes beside its key's and value's own size, and a pair of tokens in all.
ENTRY, PAIR = 120, 120
NEVER = 1 << 60


@lru_cache(maxsize=1)
def pre_token_pattern() -> regex.Pattern:
    """How byte-level BPE cuts any text into pre-tokens.

    What is a letter or a number changes with each version of Unicode. Of
    characters that Python doesn't know yet, the tokenizers library says
    whether it takes them for one.
    """
    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    known = regex.compile(r"[\p{L}\p{N}]")
    newer = [c for c in map(chr, range(128, 0x110000)) if unicodedata.category(c) == "Cn" and known.match(c)]
    others = "".join(c for c in newer if len(cut("a" + c)) > 1 and len(cut("1" + c)) > 1)
    letters, numbers, space = rf"[\p{{L}}--[{others}_]]", rf"[\p{{N}}--[{others}_]]", r"\p{White_Space}"
    return regex.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{numbers}+| ?[[^{space}\p{{L}}\p{{N}}]{others}]+"
        rf"|{space}+(?!\P{{White_Space}})|{space}+", regex.V1)


def pattern_for(text: str) -> re.Pattern | regex.Pattern:
    """A pattern whose matches are the text's pre-tokens: a faster one if all its characters are Latin-1."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return pre_token_pattern()
    return LATIN_PRE_TOKEN


def pre_tokens(text: str) -> list[str]:
    """The text cut into pre-tokens, which together are the text."""
    return pattern_for(text).findall(text)


class ByteTable:
    """Joins byte strings given by id, by copying from one array with all of them."""

    def __init__(self, of: dict[int, bytes]) -> None:
        parts = [of.get(i, b"") for i in range(max(of) + 1)]
        self.size = np.array(list(map(len, parts)))
        self.start = np.cumsum(self.size) - self.size
        self.all = np.frombuffer(b"".join(parts), np.uint8)

    def joined(self, ids: np.ndarray, most: int = 1 << 18) -> bytes:
        out = []
        for at in range(0, len(ids), most):
            part = ids[at : at + most]
            size = self.size[part]
            stop = np.cumsum(size)
            out.append(self.all[np.arange(stop[-1]) + np.repeat(self.start[part] - stop + size, size)].tobytes())
        return b"".join(out)


class PrefixBpe(dict):
    """Token ids of pre-tokens, remembered as packed 32-bit integers.

    The encoding of a prefix ends in one certain token, whatever follows
    within the prefix's own length. For each prefix, the tokens that end there
    are tried longest first; the right one is the first that byte-pair merging
    would leave apart from the last token of the prefix before it. Back
    pointers from the whole word then give its ids.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        spec = json.loads(definition)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.bytes_of = _token_bytes(vocabulary)
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]):
            pair = vocabulary[a], vocabulary[b]
            self.ranks[pair] = rank
            self.parts.setdefault(vocabulary[a + b], (*pair, rank))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.ends = ahocorasick.Automaton()
        for i, token in self.bytes_of.items():
            if i not in self.special.values():
                self.ends.add_word(token.decode("latin-1"), (i, len(token)))
        self.ends.make_automaton()
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.special_text = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.written: tuple[ByteTable, ...] = ()
        self.entries = 0
        self.apart: dict[int, bool] = {}
        self.spread = 2 * max(self.bytes_of) + 1
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def __missing__(self, word: str) -> bytes:
        found = self._encoded(word.encode("utf-8", "replace").decode("latin-1"))
        self.entries += getsizeof(word) + getsizeof(found) + ENTRY
        if self.remembered > REMEMBERED:
            self.clear()
            self.apart.clear()
            self.entries = 0
        self[word] = found
        return found

    @property
    def remembered(self) -> int:
        """About how many bytes the remembered pre-tokens and pairs take."""
        return self.entries + PAIR * len(self.apart)

    def encode(self, text: str) -> bytes:
        """The text's token ids as packed 32-bit integers."""
        if self.special_text is None or not self.special_text.search(text):
            return b"".join([self[word] for word in pre_tokens(text)])
        out, at = [], 0
        for found in self.special_text.finditer(text):
            out += [self[word] for word in pre_tokens(text[at : found.start()])]
            out.append(array("i", [self.special[found[0]]]).tobytes())
            at = found.end()
        return b"".join(out + [self[word] for word in pre_tokens(text[at:])])

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, and SHA-256 of their comma-joined ids and of the text decoded from them."""
        ids = np.frombuffer(self.encode(text), np.int32)
        if not self.written:
            self.written = ByteTable({i: b"%d," % i for i in self.bytes_of}), ByteTable(self.bytes_of)
        numbers, decoded = (table.joined(ids) for table in self.written)
        return (len(ids), hashlib.sha256(numbers[:-1]).hexdigest(),
                hashlib.sha256(decoded.decode("utf-8", "replace").encode()).hexdigest())

    def _encoded(self, word: str) -> bytes:
        last: list[int] = [-1] * (len(word) + 1)  # the token that ends each prefix
        start = [0] * (len(word) + 1)
        known, spread, done = self.apart.get, self.spread, -1
        for end, (token, length) in self.ends.iter(word):  # of those with one end, the longest first
            if end == done:
                continue
            begin = end + 1 - length
            if begin:
                pair = last[begin] * spread + token  # with a power of two, most pairs would meet in few slots of the dict
                fits = known(pair)
                if fits is None:
                    fits = self.apart[pair] = self._stay_apart(last[begin], token)
                if not fits:
                    continue
            done = end
            last[end + 1], start[end + 1] = token, begin
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = start[at]
        return array("i", reversed(ids)).tobytes()

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of both tokens ends in these two tokens.

        Follows the symbols on either side of the boundary as they grow, in
        order of merge rank. A merge across the boundary happens if it comes
        before the one that makes either symbol part of a larger one; among
        equal ranks the leftmost comes first.
        """
        left, right = self._edge(a, 1), self._edge(b, 0)
        i = j = 0
        while True:
            (x, grows_x), (y, grows_y) = left[i], right[j]
            across = self.ranks.get((x, y), NEVER)
            if across < grows_x and across <= grows_y and across < NEVER:
                return False
            if grows_x == grows_y == NEVER:
                return True
            if grows_x <= grows_y:
                i += 1
            else:
                j += 1

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at the token's right (1) or left (0) edge as it is merged, each with the rank of its end."""
        found = self.edges.get((token, side))
        if found is None:
            found, grows, inner = [(token, NEVER)], NEVER, token
            while inner in self.parts:
                *parts, grows = self.parts[inner]
                inner = parts[side]
                found.append((inner, grows))
            found.reverse()
            self.edges[token, side] = found
        return found


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _token_bytes(vocabulary: dict[str, int]) -> dict[int, bytes]:
    byte_of = {c: b for b, c in enumerate(_byte_characters())}
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes that each id of a byte-level BPE file stands for."""
    return _token_bytes(json.loads(definition)["model"]["vocab"])


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> PrefixBpe:
    """One tokenizer per Python worker, with what it remembers."""
    return PrefixBpe(definition)


def read_definition(path: str) -> str:
    """A byte-level BPE file of the tokenizers library, read where the job is started and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(definition: str, text: str = "text") -> Column:
    """The token ids of a text column as array<int>; null and empty texts have none.

    Gives the ids that the tokenizers library gives with
    ``add_special_tokens=False``, for texts of any length.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(definition)
        for texts in batches:
            yield pd.Series([np.frombuffer(bpe.encode(text), np.int32) for text in texts], dtype=object)

    return encode(plain_text(text))


def decoded(definition: str, ids: str = "ids") -> Column:
    """The text of an array<int> column of token ids; null has the empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(definition)
        for rows in batches:
            yield pd.Series([bpe.decode(row.tolist()) for row in rows], dtype=object)

    return decode(F.coalesce(F.col(ids), F.array().cast("array<int>")))


def digests(definition: str, text: str = "text") -> Column:
    """A struct of n_tokens, ids_sha256 and decoded_sha256: a text encoded and decoded again by one tokenizer per worker.

    Ids are joined by commas for their digest. Null and empty texts have no ids.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(definition)
        for texts in batches:
            yield pd.DataFrame([bpe.digests(text) for text in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(plain_text(text))
