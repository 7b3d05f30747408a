import re

import numpy as np

from matchcast.llm import jobs, prob_minhash


def _shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _classes(texts, similarity=0.8):
    """The smallest id that each text reaches over similar texts, by comparing all pairs."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = len(sets[a]), len(sets[b])
            if min(x, y) >= similarity * max(x, y):
                common = len(sets[a] & sets[b])
                if common >= similarity * (x + y - common):
                    low, high = sorted((top(a), top(b)))
                    parent[high] = low
    return {i: top(i) for i in sets}


def test_classes_match_comparison_of_all_pairs(spark, folder, documents):
    got = {r["doc_id"]: r["class_id"] for r in jobs.near_duplicates(spark, folder).collect()}
    assert got == _classes(documents)
    assert len(set(got.values())) < len(got)


def test_a_chain_of_ever_changing_copies_is_one_class(make):
    words = [f"word{i}" for i in range(120)]
    chain = [" ".join(words[4 * k : 4 * k + 80]) for k in range(10)]  # neighbours share 72 of 80 shingles
    got = prob_minhash.near_duplicate_classes(make([(20 - i, t) for i, t in enumerate(chain)] + [(1, "apart from all others")]))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == {**{20 - i: 11 for i in range(10)}, 1: 1}


def test_few_similar_pairs_in_a_large_group_of_less_similar_texts_are_found(make):
    random = np.random.default_rng(3)
    texts = {}
    for i in range(300):  # made-up edited copies of one text that is itself absent
        words = [f"word{k}" for k in range(300)]
        for k in random.choice(300, 5, replace=False):
            words[k] = f"edit{i}x{k}"
        texts[i] = " ".join(words)
    want = _classes(texts)
    assert len(set(want.values())) == 282
    got = prob_minhash.near_duplicate_classes(make(list(texts.items())))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == want


def test_shared_shingles_are_counted_exactly():
    random = np.random.default_rng(4)
    sets = [np.unique(random.integers(-60, 60 if i % 3 else 4000, 50 + i).astype(np.int32)) for i in range(70)]
    got = prob_minhash._common(sets, np.array([len(s) for s in sets]), 30)
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:30]]
    assert (np.triu(got, 1) == np.triu(want, 1)).all()


def test_registers_agree_as_often_as_the_weighted_similarity_says():
    random = np.random.default_rng(1)
    element = random.integers(1, 1 << 60, 60).astype(np.uint64)
    one, two = random.uniform(0.2, 3, 60), random.uniform(0.2, 3, 60)
    one[:15], two[45:] = 0, 0
    m, a, b = 20_000, one > 0, two > 0
    signed = prob_minhash.prob_minhash(
        np.concatenate([element[a], element[b]]), np.repeat([0, 1], [a.sum(), b.sum()]), np.concatenate([one[a], two[b]]), 2, m)
    both = a & b
    ratio = np.maximum(one[None] / one[both, None], two[None] / two[both, None]).sum(1)
    assert abs((signed[0] == signed[1]).mean() - (1 / ratio).sum()) < 0.015


def test_odd_and_empty_tables(odd, empty):
    got = {r["doc_id"]: r["class_id"] for r in prob_minhash.near_duplicate_classes(odd).collect()}
    assert got == {i: i for i in range(1, 11)}
    assert prob_minhash.near_duplicate_classes(empty).isEmpty()
