"""Benchmark overlap against a plain search of every window in every document."""

import re

from matchcast.llm import jobs
from matchcast.llm.benchmark_windows import contaminated_words
from matchcast.sources.tables import read_table

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, size=10):
    """{document's place in the list: (n_words, n_hit, items)} by looking for every window everywhere."""
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out.append((doc, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    return sorted(out, key=repr)


def _found(frame):
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in frame.collect()), key=repr)


def test_whole_tables_match_a_plain_search(spark, folder, documents):
    items = [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").collect()]
    want = _plain(list(documents.items()), items)
    got = contaminated_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    assert _found(got) == want
    assert any(n for _, _, n, _ in want)


# Made-up items: one of ordinary length, short ones, a repeated one, two ids with one text, and awkward ones.
LONG = "The quick brown fox jumps over the lazy dog while nine cats watch from a warm roof"
ITEMS = [(10, LONG), (9, LONG.upper()), (2, "only three words"), (3, "word"), (3, "another text of item three"), (4, None),
         (5, ""), (6, "!!"), (None, "an item without id"), (7, "a a a a a a a a a a a a"), (8, "é中文 x É")]


def test_places_lengths_and_odd_rows(spark, make, odd, empty):
    items = spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr("*", "'x' AS words", "'y' AS shingle")
    texts = [
        (1, LONG), (2, "before " + LONG[:60] + " after"), (3, "the quick brown fox jumps over the lazy dog while ten cats"),
        (4, f"{LONG}. {LONG}"), (5, " ".join(LONG.split()[3:14])), (6, "a " * 40), (7, "Only THREE--words; an item, without id"),
        (8, "é中文, x É é中文 X é"), (9, "only three"), (10, None), (10, "three words only three words"), (10, None)]
    assert _found(contaminated_words(make(texts), items)) == _plain(texts, ITEMS)
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    assert _found(contaminated_words(odd, items)) == _plain(rows, ITEMS)
    assert contaminated_words(empty, items).count() == 0
    clean = contaminated_words(make(texts), items.where("false")).collect()
    assert len(clean) == len(texts) and not any(r.contaminated or r.n_hit or r["items"] for r in clean)


def test_job_counts_and_digests(spark, folder):
    rows = jobs.benchmark_overlap(spark, folder).collect()
    assert all((r.n_hit > 0) == r.contaminated == (r.n_items > 0) for r in rows)
    assert {r.items_sha256 for r in rows if not r.contaminated} == {
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"}  # of no text
