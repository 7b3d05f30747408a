"""Encoding, decoding and edit-aware counts, against the tokenizers library."""

import hashlib
import os
import random
import sys
import time

import pytest
from tokenizers import Tokenizer

from conftest import ODD_ROWS
from matchcast.llm import jobs, prefix_bpe, token_tree

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@pytest.fixture(scope="module")
def bpe():
    return prefix_bpe.PrefixBpe(prefix_bpe.read_definition(FILE))


def _ids(bpe, text):
    return list(memoryview(bpe.encode(text)).cast("i"))


def test_ids_and_texts_match_the_library(spark, folder, documents, library):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for i, text in documents.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[i] = len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))
    assert {r["doc_id"]: tuple(r)[1:] for r in jobs.token_digests(spark, folder).collect()} == want


def test_random_strings(library, bpe):
    draw = random.Random(5)
    alphabet = "aaabcdeinorst  \n\t' 　é中🙂́\x00\x1c\x85​٣½²ª_-.,$1234567890" + "ABCDE"
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 60))) for _ in range(20_000)]
    texts += ["a<|endoftext|>b <|endoftext|>", "<|endoftext|", " " * 999, "ab" * 3000, "'s's'S'll", *(r[1] or "" for r in ODD_ROWS)]
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert _ids(bpe, text) == known.ids, text[:99]
        assert bpe.decode(known.ids) == library.decode(known.ids, skip_special_tokens=False)


def test_newer_letters_are_cut_as_the_library_cuts_them(library, bpe):
    newer = [0x1C89, 0xA7CB, 0x105C0, 0x558, 0x88F, 0xA7CE, 0x16EA0, 0x11DE0, 0x323B0, 0x3D000, 0x1E6C0]
    for c in map(chr, newer):
        for text in (f"a{c}b", f"1{c}1", f"! {c}!", f" {c}{c} x"):
            assert _ids(bpe, text) == library.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_what_is_remembered_is_bounded_in_bytes(library, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "REMEMBERED", 200_000)
    small = prefix_bpe.PrefixBpe(prefix_bpe.read_definition(FILE))
    text = " ".join(f"word{i:x}s and{i * 7919:x}" for i in range(20_000))  # one text with ever new words
    assert _ids(small, text) == library.encode(text, add_special_tokens=False).ids
    held = sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in small.items()) + sys.getsizeof(dict(small)) + sys.getsizeof(small.apart)
    assert small.remembered < 210_000 and held < 400_000


def test_time_grows_with_the_number_of_edits(bpe):
    seconds = []
    for n in (20_000, 80_000):
        tree = token_tree.TokenTree("some words in a row " * n, bpe)
        start = time.process_time()
        tree.apply([(20 * i + 5, 20 * i + 10, "thing") for i in range(n)])
        seconds.append(time.process_time() - start)
        assert tree.total == 5 * n + 1 and tree.text.count("thing") == n
    assert seconds[1] < 8 * seconds[0]  # with the square it would be 16 times


def test_random_edits_count_as_the_edited_text(library, bpe):
    draw = random.Random(6)
    alphabet = "aeinorst  \n'é中12.,"
    for _ in range(3000):
        text = "".join(draw.choices(alphabet, k=draw.randint(0, 50)))
        cuts = sorted(draw.choices(range(len(text) + 1), k=2 * draw.randint(0, 3)))
        edits = [(a, b, "".join(draw.choices(alphabet, k=draw.randint(0, 4)))) for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
        edited, at = "", 0
        for a, b, new in edits:
            edited, at = edited + text[at:a] + new, b
        edited += text[at:]
        tree = token_tree.TokenTree(text, bpe)
        tree.apply(edits)
        assert (tree.text, tree.total) == (edited, len(library.encode(edited, add_special_tokens=False).ids)), (text, edits)


def test_an_edit_encodes_only_its_surroundings(bpe):
    tree = token_tree.TokenTree("some words in a row " * 5000, bpe)
    tree.apply([(50_005, 50_010, "thing")])
    assert 0 < tree.recounted < 10


def test_redacted_counts_match_the_library(spark, folder, documents, library):
    for r in jobs.redacted_token_counts(spark, folder).collect():
        text, at, edited = documents[r["doc_id"]], 0, ""
        for start, stop, new in token_tree.redactions(text):
            edited, at = edited + text[at:start] + new, stop
        assert r["n_tokens_before"] == len(library.encode(text, add_special_tokens=False).ids)
        assert r["n_tokens"] == len(library.encode(edited + text[at:], add_special_tokens=False).ids)


def test_odd_and_empty_tables(odd, empty):
    definition = prefix_bpe.read_definition(FILE)
    counted = token_tree.edited_token_counts(odd, definition).collect()
    assert len(counted) == odd.count()
    assert {r["n_tokens"] for r in counted if r["doc_id"] in (1, 2)} == {0}
    assert token_tree.edited_token_counts(empty, definition).isEmpty()
    ids = odd.select("text", prefix_bpe.encoded(definition).alias("ids"))
    for r in ids.select("text", prefix_bpe.decoded(definition).alias("back")).collect():
        assert r["back"] == (r["text"] or "")
    assert empty.select(prefix_bpe.encoded(definition)).isEmpty()
