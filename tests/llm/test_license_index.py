import re

from matchcast.llm import jobs, license_index

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _base(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
             for i in range(len(words)) if words[i : i + len(p)] == p]
    at = [i for i, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_base_phrases_match_plain_search(spark, folder, documents):
    got = jobs.license_labels(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: _base(t) for i, t in documents.items()}
    assert any(r["n_base"] for r in got)
    for r in got:
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""}
        assert 0 <= r["score"] <= 1


def test_a_grant_is_found_without_its_name_and_needs_its_key_phrases(make):
    grant = next(t.text for t in license_index.TEMPLATES if t.text.startswith("permission is hereby"))
    rows = [(1, f"Intro. {grant.upper()}, etc."), (2, grant.replace("without restriction", "with limits")),
            (3, "The MIT-License; and the mit  license."), (4, "mit licensed")]
    got = {r["doc_id"]: r for r in license_index.license_scan(make(rows)).collect()}
    assert [got[i]["labels"] for i in (1, 2, 3, 4)] == ["mit", "", "mit", ""]
    assert got[1]["score"] == 1 and got[1]["n_base"] == 0 and got[1]["first_word"] is None
    assert (got[3]["n_base"], got[3]["first_word"], got[3]["last_word"]) == (2, 1, 5)


def test_reserved_rights_give_way_to_a_grant_and_grants_may_lack_their_first_words(make):
    rows = [(1, "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted."),
            (2, "Copyright. All rights reserved."),
            (3, "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
            (4, "distribute this software for any purpose")]
    got = {r["doc_id"]: r for r in license_index.license_scan(make(rows)).collect()}
    assert [got[i]["labels"] for i in (1, 2, 3, 4)] == ["bsd", "proprietary", "isc", "isc"]
    assert all(0 < r["score"] <= 1 for r in got.values())


def test_odd_and_empty_tables(odd, empty):
    got = license_index.license_scan(odd).collect()
    assert len(got) == odd.count()
    assert {r["n_words"] for r in got if r["doc_id"] in (1, 2, 3, 10)} == {0}
    assert license_index.license_scan(empty).isEmpty()
