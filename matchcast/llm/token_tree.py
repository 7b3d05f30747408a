"""Token counts that follow edits of a text without encoding it again."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from matchcast.llm.prefix_bpe import PrefixBpe, pattern_for, pre_tokens, tokenizer
from matchcast.llm.rows import plain_text

#: (start, stop, replacement): characters of the text before any edit.
Edit = tuple[int, int, str]

#: Personal data and keys to blank, and what stands for them.
REDACTIONS = (
    (re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"), "<email>"),
    (re.compile(r"\b(?:\d{1,3}\.){3}\d{1,3}\b"), "<address>"),
    (re.compile(r"\b(?:AKIA[0-9A-Z]{16}|(?:sk|ghp|gho)[-_][A-Za-z0-9_-]{16,})"), "<key>"),
    (re.compile(r"\+?\d[\d ()-]{7,}\d"), "<phone>"),
)
#: A match of the pre-token pattern looks at most this many characters beyond its end.
LOOKAHEAD = 2


class TokenTree:
    """A text's token counts by pre-token, with sums over ever larger stretches above them.

    A leaf is a stretch of text that begins where a pre-token does: one
    pre-token at first, none or several after edits.
    """

    def __init__(self, text: str, bpe: PrefixBpe) -> None:
        words = pre_tokens(text) or [""]
        self.text, self.bpe, self.recounted = text, bpe, 0
        self.width = 1 << max(0, len(words) - 1).bit_length()
        self.tokens = self._tree(np.fromiter((len(bpe[w]) // 4 for w in words), np.int64, len(words)))
        self.starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)), out=self.starts[1:])

    def _tree(self, leaves: np.ndarray) -> np.ndarray:
        sums = np.zeros(2 * self.width, np.int64)
        level, size = sums[self.width :], self.width
        level[: len(leaves)] = leaves
        while size > 1:
            sums[size // 2 : size] = sums[size : 2 * size].reshape(-1, 2).sum(1)
            size //= 2
        return sums

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def apply(self, edits: list[Edit]) -> None:
        """Make the edits, given in order and without overlap.

        The edited text is built once. From before each edit, pre-tokens are
        encoded anew to where the old and the new cuts meet again.
        """
        parts, stops, at = [], [], 0
        for start, stop, replacement in edits:
            parts += [self.text[at:start], replacement]
            at = stop
        text = "".join([*parts, self.text[at:]])
        shift = 0
        for start, stop, replacement in edits:
            shift += len(replacement) - (stop - start)
            stops.append((stop + shift, shift))
        pattern, old, new = pattern_for(text), self.starts, self.starts.copy()
        done, moved, i = 0, 0, 0
        while i < len(edits):
            first = max(done, int(np.searchsorted(old, edits[i][0] - LOOKAHEAD, "right")) - 1, 0)
            new[done : first + 1] = old[done : first + 1] + moved
            at, tokens = int(new[first]), 0
            passed, moved = stops[i]
            i += 1
            while True:
                while i < len(edits) and edits[i][0] + moved <= at:
                    passed, moved = stops[i]
                    i += 1
                if at >= passed:
                    done = first + 1 + int(np.searchsorted(old[first + 1 :], at - moved))
                    if old[done] == at - moved:
                        break
                word = pattern.match(text, at)
                tokens += len(self.bpe[word[0]]) // 4
                self.recounted += 1
                at = word.end()
            new[first + 1 : done] = at
            self._set(first, done, tokens)
        new[done:] = old[done:] + moved
        self.text, self.starts = text, new

    def _set(self, first: int, last: int, tokens: int) -> None:
        """Leaf ``first`` now has the tokens of all leaves before ``last``; the sums above follow."""
        low, high = self.width + first, self.width + last - 1
        self.tokens[low : high + 1] = 0
        self.tokens[low] = tokens
        while low > 1:
            low, high = low // 2, high // 2
            self.tokens[low : high + 1] = self.tokens[2 * low : 2 * high + 2].reshape(-1, 2).sum(1)


def redactions(text: str) -> list[Edit]:
    """Edits that blank e-mail and network addresses, keys and phone numbers, in order and without overlap."""
    found = sorted(
        (m.start(), -m.end(), name) for pattern, name in REDACTIONS for m in pattern.finditer(text))
    edits: list[Edit] = []
    for start, stop, name in found:
        if not edits or start >= edits[-1][1]:
            edits.append((start, -stop, name))
    return edits


def edited_token_counts(
    docs: DataFrame, definition: str, edits: Callable[[str], list[Edit]] = redactions
) -> DataFrame:
    """Each document's token count before and after its edits.

    The counts of a text's pre-tokens are the leaves of a tree of sums. An
    edit encodes the pre-tokens it touches and those beside them again, and
    changes the sums above them; the rest of the text isn't encoded twice.

    Takes rows with doc_id and text, a byte-level BPE definition, and a
    function that gives a text's edits in order and without overlap. Returns
    per row doc_id, n_tokens_before, n_tokens (both without special tokens),
    n_edits and n_recounted, the pre-tokens encoded again. Null texts count as
    empty, with no token; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(definition)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tree, changes = TokenTree(text, bpe), edits(text)
                before = tree.total
                tree.apply(changes)
                rows.append((before, tree.total, len(changes), tree.recounted))
            out = pd.DataFrame(rows, columns=["n_tokens_before", "n_tokens", "n_edits", "n_recounted"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", plain_text().alias("text")).mapInPandas(
        counted, f"doc_id {kind}, n_tokens_before long, n_tokens long, n_edits long, n_recounted long")
