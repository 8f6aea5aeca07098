"""License phrases by word, and notices with a few errors."""

from __future__ import annotations

import random
import re

import pytest

from billguard.llm.license_scan import NOTICES, PHRASES, _searches, find_licenses, license_digest, scan_text


def phrase_places(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places)


@pytest.mark.parametrize("text", [
    None, "", "CC-BY cc by cc, by! accby cc byx", "All rights\n reserved. ALL RIGHTS RESERVED é all rights réserved",
    "The GNU General Public License", "general public general public license",
])
def test_phrases_match_plain_python(text):
    found = scan_text(text)
    assert (found["n_words"], found["exact"]) == phrase_places(text)


def with_errors(notice, edits, rng):
    """The notice with ``edits`` letters outside the brackets replaced."""
    parts = re.split(r"(\[[^]]*\])", notice)
    loose = [(i, k) for i, part in enumerate(parts) if not part.startswith("[") for k, c in enumerate(part) if c != " "]
    for i, k in rng.sample(loose, min(edits, len(loose))):
        parts[i] = parts[i][:k] + "q" + parts[i][k + 1 :]
    return "".join(parts).replace("[", "").replace("]", "")


def test_every_notice_is_found_with_edits():
    rng = random.Random(3)
    for notice, label in NOTICES.items():
        for edits in range(len(notice.replace("[", "").replace("]", "")) // 10 + 1):
            found = scan_text(f"ñ start of it {with_errors(notice, edits, rng)} and on")
            assert any(n[2] == label and n[0] == 4 and n[1] == 3 + len(notice.split()) for n in found["near"]), (notice, edits)
    assert scan_text("a licence is not a notice, and rights are not reserved here")["near"] == []


def test_seeds_lose_nothing_against_matching_everywhere():
    rng = random.Random(9)
    for _ in range(150):
        parts = [with_errors(n, rng.randrange(8), rng) for n in rng.sample(list(NOTICES), 2)]
        text = " ".join(["some words", parts[0], "license version 2 0 under the", parts[1], "end"])
        body = f" {text} "
        want = {
            label for label, edits, _, matcher, _ in _searches(0.1)
            if any(sum(m.fuzzy_counts) <= edits for m in matcher.finditer(body))
        }
        assert {n[2] for n in scan_text(text)["near"]} == want, text


@pytest.mark.parametrize("text, labels", [
    ("Released under the BSD license", {"bsd"}), ("Released under the GPL license", set()), ("Released under the ISC license", {"isc"}),
    ("Released under the MPL license", set()), ("Released under the MIT licence", {"mit"}), ("Licensed under CC BY-SA 4.0", {"cc-by-sa"}),
    ("Licensed under CC BY-NC-ND", set()), ("Licensed under the Apache License, Version 1.1", set()),
    ("Licensed under the Apache License, Version 2.0", {"apache-2.0"}),
])
def test_one_license_is_not_taken_for_another(text, labels):
    assert {n[2] for n in scan_text(text)["near"]} == labels


def test_many_notices_in_one_text_take_linear_time():
    found = scan_text("all rights reserved " * 20000)
    assert [w for w, _ in found["exact"]] == list(range(0, 60000, 3)) and len(found["near"]) == 20000


def test_digest(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Released under the MIT Licence. CC BY", "x")], "doc_id long, text string, score string")
    row = license_digest(find_licenses(docs)).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (7, 1, 5, 5)
    assert (row.base_labels, row.labels, row.score) == ("cc-by", "cc-by,mit", 1.0)
    assert license_digest(find_licenses(odd_docs)).count() == odd_docs.count()
    assert find_licenses(no_docs).count() == 0
