"""License phrases and notices against a search that compares words one by one."""

from __future__ import annotations

import re

from binwatch.llm.license_scan import NOTICES, PHRASES, noticed, scan_licenses, with_keys

from .made_texts import prose

MIT = NOTICES[1][1]
BSD = next(text for label, text in NOTICES if label == "bsd")


def words_in(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def base_by_trial(text: str | None) -> tuple:
    words, places, labels = words_in(text), [], set()
    for label, phrase in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += at
        labels |= {label} if at else set()
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(labels))


def test_phrases_equal_those_found_by_trial(spark, odd_docs, odd_texts):
    texts = [
        "The MIT-License, the mit  license and the General\nPublic License.", "mit licenses", "license",
        "Apache license" * 3, "Kİ MIT LICENSE İK x", "Émit license", prose(4, 50) + " mit license",
        "mit license " * 3000, "apache\x00license",
    ]
    rows = [(1000 + i, t) for i, t in enumerate(texts)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = scan_licenses(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=str)
    assert got == sorted(((i, *base_by_trial(t)) for i, t in odd_texts + rows), key=str)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)


def test_notices_are_found_whole_changed_and_repeated(spark):
    changed = BSD.replace("source and binary", "source or in binary").upper()
    half = " ".join(BSD.split()[:9])
    texts = {
        1: f"{prose(1)} {BSD} {prose(2)}", 2: f"{prose(3)}\n{changed}", 3: half, 4: (MIT + " ") * 40,
        5: "Licensed under CC BY-NC 4.0.", 6: "Licensed under the terms of this house.", 7: prose(5, 3000),
        8: f"{half} {prose(6)} {' '.join(BSD.split()[9:])}",
    }
    rows = [*texts.items(), (1, texts[1]), (None, texts[5])]
    got = [(r.doc_id, r.labels) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    expected = {1: "bsd", 2: "bsd", 3: "", 4: "mit", 5: "cc-by-nc", 6: "", 7: "", 8: ""}
    assert sorted(got, key=str) == sorted([*expected.items(), (1, "bsd"), (None, "cc-by-nc")], key=str)


def test_places_of_a_notice(spark):
    docs = spark.createDataFrame([(1, f"one two three {BSD} four")], "doc_id long, text string")
    best = noticed(with_keys(docs)).orderBy("share", ascending=False).first()
    assert (best.label, best.share, best["first"], best["last"]) == ("bsd", 1.0, 3, 2 + len(words_in(BSD)))


def test_runs_without_python_workers(odd_docs, no_docs):
    plan = scan_licenses(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
    assert scan_licenses(no_docs).count() == 0
