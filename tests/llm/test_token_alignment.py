"""Aligned tokens against a byte-by-byte comparison with the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers as tokenizers_library

from matchcast.llm import jobs, token_alignment
from matchcast.llm.prefix_bpe import read_definition, token_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
BPE, PIECES = os.path.join(FOLDER, jobs.TOKENIZER_FILE), os.path.join(FOLDER, jobs.PIECES_FILE)


def _plain(texts):
    """The job's columns for each text, from the owner of every byte."""
    a = tokenizers_library.Tokenizer.from_file(BPE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    bytes_a = token_bytes(read_definition(BPE))
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
    rows, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts_a, parts_b = [bytes_a[i] for i in ids_a], [bytes_b[i] for i in ids_b]
        if b"".join(parts_a) != b"".join(parts_b):
            ids_a, ids_b, parts_a, parts_b = [], [], [], []
        owner_a, owner_b = ([k for k, p in enumerate(parts) for _ in p] for parts in (parts_a, parts_b))
        links = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups, i, j = [], 0, 0
        for k in range(len(owner_a)):
            if k + 1 == len(owner_a) or (owner_a[k] != owner_a[k + 1] and owner_b[k] != owner_b[k + 1]):
                sides = ids_a[i : owner_a[k] + 1], ids_b[j : owner_b[k] + 1]
                groups.append("|".join(",".join(map(str, side)) for side in sides))
                i, j = owner_a[k] + 1, owner_b[k] + 1
        pairs = [(ids_a[x], ids_b[y]) for x, y in links]
        counts.update(pairs)
        rows.append((len(ids_a), len(ids_b), len(groups), pairs, ";".join(groups)))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [(n_a, n_b, n_groups, len(pairs), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, n_groups, pairs, groups in rows]


def _found(frame):
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert frame.columns == ["doc_id", *columns]
    return sorted(((r.doc_id, *(r[c] for c in columns)) for r in frame.collect()), key=repr)


def _aligned(frame, **settings):
    with open(PIECES, "rb") as file:
        return token_alignment.aligned_documents(frame, read_definition(BPE), file.read(), **settings)


def test_whole_table_matches_byte_comparison(spark, folder, documents):
    want = [(i, *row) for i, row in zip(documents, _plain(documents.values()), strict=True)]
    assert _found(jobs.token_agreement(spark, folder)) == sorted(want, key=repr)


def test_odd_texts_and_rare_pairs(make, odd, empty):
    more = make([(20, "a <|endoftext|> </s> <0x41> ▁ b"), (21, "   spaces  \t and more "), (22, "\U0001f468‍\U0001f469 ﬁ Å"), (23, " " * 3000)])
    rows = odd.unionByName(more)
    texts = [(r.doc_id, r.text) for r in rows.collect()]
    want = sorted(((i, *row) for (i, _), row in zip(texts, _plain([t for _, t in texts]), strict=True)), key=repr)
    assert _found(_aligned(rows)) == want
    for common in (0, 5):  # the other irregular pairs go through the join
        assert _found(_aligned(rows, common_pairs=common)) == want
    assert _aligned(empty).count() == 0
