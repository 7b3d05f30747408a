"""Find licence texts through a positional index of their rarest words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import plain_text

#: ASCII letters in lower case and digits; other ASCII separates words, other characters belong to them.
_WORD_BYTES = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32
    for c in range(256)
)


@dataclass(frozen=True)
class Template:
    """A licence text to look for.

    ``required`` phrases must stand in the file where the template has them.
    With none, the whole template must, word for word.
    """

    label: str
    text: str
    required: tuple[str, ...] = ()
    base: bool = False


#: Label of files that reserve all rights. Headers of free licences say so too, so it gives way to any other.
RESERVED = "proprietary"
#: Names of licences, and the notices that grant them without naming them.
TEMPLATES = (
    Template("mit", "mit license", base=True),
    Template("apache", "apache license", base=True),
    Template("gpl", "general public license", base=True),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by", "creative commons attribution"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template(RESERVED, "all rights reserved"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge", "without restriction")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met",
             ("redistribution and use in source and binary forms",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", ("distribute this software for any purpose",)),
)
#: Words looked up for each template: the rarest of those that a file must have.
LOOKED_UP = 4


class _Index:
    """Where each template's rarest required words stand in it."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[bytes, float]) -> None:
        self.templates = templates
        self.words = [t.text.encode().split() for t in templates]
        self.required = [
            [(t.text[: t.text.index(p)].count(" "), p.encode().split()) for p in t.required or (t.text,)]
            for t in templates]
        self.postings: dict[bytes, list[tuple[int, list[int]]]] = defaultdict(list)
        self.looked_up: list[int] = []
        for t, phrases in enumerate(self.required):
            places = defaultdict(list)
            for at, phrase in phrases:
                for k, word in enumerate(phrase):
                    places[word].append(at + k)
            rarest = sorted(places, key=lambda w: (-rarity[w], w))[:LOOKED_UP]
            self.looked_up.append(len(rarest))
            for word in rarest:
                self.postings[word].append((t, places[word]))

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(template, start in the file, share of the template's words in their place)."""
        rare = self.postings.keys() & words
        if not rare:
            return
        here = defaultdict(list)
        for i, word in enumerate(words):
            if word in rare:
                here[word].append(i)
        starts: dict[int, list[set[int]]] = defaultdict(list)
        for word in rare:
            for t, places in self.postings[word]:
                starts[t].append({i - at for i in here[word] for at in places})
        for t, agreed in starts.items():
            if len(agreed) == self.looked_up[t]:
                for start in set.intersection(*agreed):
                    # A file that leaves out a template's first words has its start before the file's.
                    if all(start + at >= 0 and words[start + at : start + at + len(p)] == p for at, p in self.required[t]):
                        part = words[max(start, 0) : start + len(self.words[t])]
                        same = sum(x == y for x, y in zip(part, self.words[t][max(-start, 0) :], strict=False))
                        yield t, start, same / len(self.words[t])


def license_scan(files: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Labels of the licences that each file names or grants.

    The rarity (inverse document frequency) of every word in a template is
    counted over all files first. Then each file's rarest licence words are
    looked up in the templates' positional index; starts on which the
    positions of all of them agree are verified by the required phrases.

    Takes rows with doc_id and text. Returns per row doc_id, n_words, n_base
    (places of base templates), first_word and last_word (smallest and largest
    start of those, in words from 0, else null), base_labels, labels (sorted,
    comma-joined) and score (the largest share of a template's words found in
    place). Null and empty texts have no words and no labels; repeated rows
    each give a row; other columns are left out.
    """
    texts = files.select("doc_id", plain_text().alias("text"))
    vocabulary = frozenset(w for t in templates for w in t.text.encode().split())
    counted = texts.select("text").mapInPandas(
        lambda batches: _document_counts(batches, vocabulary), "word string, n long"
    ).groupBy("word").agg(F.sum("n").alias("n")).collect()  # as many rows as the templates have words
    n_files = {r["word"]: r["n"] for r in counted}
    total = n_files.get("", 0)
    index = _Index(templates, {w: math.log((1 + total) / (1 + n_files.get(w.decode(), 0))) for w in vocabulary})
    kind = files.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(
        lambda batches: _scanned(batches, index),
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double")


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _document_counts(batches: Iterator[pd.DataFrame], vocabulary: frozenset[bytes]) -> Iterator[pd.DataFrame]:
    """In how many files each word stands; the empty word counts all files."""
    seen: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(vocabulary.intersection(_words(text)))
        seen[b""] += len(batch)
    if seen:
        yield pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})


def _scanned(batches: Iterator[pd.DataFrame], index: _Index) -> Iterator[pd.DataFrame]:
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = _words(text)
            found = list(index.matches(words))
            labels = {index.templates[t].label for t, _, _ in found}
            base = [(start, index.templates[t].label) for t, start, _ in found if index.templates[t].base]
            rows.append((
                len(words), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                ",".join(sorted({label for _, label in base})),
                ",".join(sorted(labels - {RESERVED} or labels)),
                max((share for _, _, share in found), default=0.0)))
        out = pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out
