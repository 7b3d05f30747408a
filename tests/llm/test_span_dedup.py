"""Sentence and line dedup, against plain Python versions that hold the whole corpus."""

import re

from pyspark.sql import functions as F

from matchcast.llm import jobs, line_windows, sentence_spans

#: Made-up prose for the tests.
PASSAGE = ("Three boats left the harbour before dawn that day. Nobody on the pier could say where they were going. "
           "By noon the wind had turned and the first of them was back.")


def _uncovered(texts, split, runs, glue):
    """Texts without the pieces that any but the first occurrence of a run covers."""
    first = {}
    for doc in sorted(texts):
        for run, at, _ in runs(split(texts[doc])):
            first.setdefault(run, (doc, at))
    out = {}
    for doc, text in texts.items():
        pieces = split(text)
        cut = {i for run, at, stop in runs(pieces) if first[run] != (doc, at) for i in range(at, stop)}
        out[doc] = glue.join(p for i, p in enumerate(pieces) if i not in cut) if cut else text
    return out


def _line_runs(pieces):
    clean = [p.replace("\r", " ").replace("\t", " ").strip(" ") for p in pieces]
    return [(tuple(clean[i : i + 3]), i, i + 3) for i in range(len(clean) - 2) if any(clean[i : i + 3])]


def _sentence_runs(pieces):
    clean = [re.sub(r"[\r\n\t]", " ", p).rstrip(" ").lower() for p in pieces]
    for i in range(len(pieces) - 1):
        n = 2 if len(clean[i]) + len(clean[i + 1]) >= sentence_spans.LONG_PAIR else 3
        if i + n <= len(pieces):
            yield tuple(clean[i : i + n]), i, i + n


def _texts(frame):
    return {r["doc_id"]: r["text"] for r in frame.select("doc_id", "text").collect()}


def test_line_dedup_matches_plain_version(spark, folder, documents):
    got = _texts(jobs.line_dedup(spark, folder))
    assert got == _uncovered(documents, lambda t: t.split("\n"), _line_runs, "\n")
    assert got != documents


def test_sentence_dedup_matches_plain_version(spark, folder, documents):
    # Java's \s is ASCII white space
    split = lambda t: re.split(r"(?:(?<=[.!?。！？][ \t\n\x0b\f\r])|(?<=\n))(?=[^ \t\n\x0b\f\r])", t)
    got = _texts(jobs.sentence_dedup(spark, folder))
    assert got == _uncovered(documents, split, lambda p: list(_sentence_runs(p)), "")
    assert got != documents


def test_a_passage_inside_other_documents_stays_only_once(make):
    rows = [(i, f"Document {i} begins in its own way. {PASSAGE} It ends with number {i}.") for i in (3, 1, 2)]
    got = _texts(sentence_spans.dedup_sentences(make(rows)).select("row.doc_id", "text"))
    assert PASSAGE in got[1]
    assert got[2] == "Document 2 begins in its own way. It ends with number 2."
    assert got[3] == "Document 3 begins in its own way. It ends with number 3."


def test_copies_with_other_spacing_are_found(make):
    # Three sentences, of which two have 100 characters together only when the line breaks between them count.
    first, second, third = "The ferry left the old pier at six in the morning.", "It carried forty people and one dog that day.", "All came back."
    assert len(first) + len(second) < sentence_spans.LONG_PAIR <= len(first) + len(second) + 5
    rows = [(1, f"{first}\n\n\n\n\n{second} {third} One."), (2, f"{first} {second} {third} Two.")]
    assert _texts(sentence_spans.dedup_sentences(make(rows)).select("row.doc_id", "text"))[2] == "Two."


def test_overlapping_windows_cut_a_block_and_a_repeat_within_a_text(make):
    block = "\n".join(f"line {i}" for i in range(5))
    rows = [(1, f"{block}\nmiddle\n{block}"), (2, f"top\n{block}"), (3, "line 0\nline 1\nother")]
    out = line_windows.dedup_lines(make(rows)).select("row.doc_id", "text", "n_cut").collect()
    assert {tuple(r) for r in out} == {(1, f"{block}\nmiddle", 5), (2, "top", 5), (3, "line 0\nline 1\nother", 0)}


def test_odd_and_empty_tables(odd, empty):
    for dedup in (line_windows.dedup_lines, sentence_spans.dedup_sentences):
        found = dedup(odd)
        rows = found.select("row.*").collect()
        assert sorted(rows, key=repr) == sorted(odd.collect(), key=repr)
        twice = [r["text"] for r in found.where("row.doc_id = 5").select("text").collect()]
        assert len(twice) == 2 and len(set(twice)) == 1 and twice[0]
        assert found.where(F.col("text").isNull()).isEmpty()
        assert dedup(empty).isEmpty()
