import re
from collections import Counter

from matchcast.llm import host_rules, jobs


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_plain_counts(spark, folder, documents):
    got = jobs.host_verdicts(spark, folder).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: _measures(t) for i, t in documents.items()}
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert any(r["kept"] for r in got)


def test_a_poor_host_takes_its_documents_along_but_two_failures_do_not(make):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good if i % 50 == 0 else "short", "spam.example") for i in range(400)]
    rows += [(1000 + i, good, f"host{i % 20}.example") for i in range(2000)]
    rows += [(5000, good, "new.example"), (5001, "short", "new.example")]
    kept = {r["doc_id"]: r["kept"] for r in host_rules.judge_documents(make(rows, extra=("row", "rate", "mean"))).collect()}
    assert not any(kept[i] for i in range(400))
    assert all(kept[1000 + i] for i in range(2000))
    assert kept[5000] and not kept[5001]


def test_a_host_far_above_all_others_loses_its_documents(make):
    good = " ".join(f"word{i}" for i in range(80))
    text = lambda i, failing: "short" if i % 10 < failing else good
    rows = [(i, text(i, 4), "poor.example") for i in range(200)]
    rows += [(1000 + i, text(i // 20, 1), f"host{i % 20}.example") for i in range(4000)]
    rows += [(9000 + i, text(i, 4), "small.example") for i in range(10)]
    kept = {r["doc_id"] for r in host_rules.judge_documents(make(rows)).collect() if r["kept"]}
    assert not kept & set(range(200))
    assert kept == {i for i, t, host in rows if t == good and host != "poor.example"}


def test_odd_and_empty_tables(make, odd, empty):
    got = host_rules.judge_documents(odd).collect()
    assert len(got) == odd.count()
    assert {(r["n_words"], r["kept"]) for r in got if r["doc_id"] in (1, 2, 3, 10)} == {(0, False)}
    assert host_rules.judge_documents(empty).isEmpty()
