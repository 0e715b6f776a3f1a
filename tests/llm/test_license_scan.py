"""Licence notices against a plain search, phrase by phrase and window by window."""

from __future__ import annotations

from marquee.llm import license_scan
from tests.llm.made_up import documents, odd_rows, prose, words_of

NOTICE_SETS = [(set(words_of(t)), len(words_of(t)) + 4, label) for t, label in license_scan.NOTICES.items()]


def spans(notice: set, length: int, words: list[str]) -> list[tuple[int, int]]:
    """All runs of words up to ``length`` that have nine tenths of a notice and no shorter such run inside."""
    found = []
    for i in range(len(words)):
        if words[i] in notice and len(notice.intersection(words[i:i + length])) >= 0.9 * len(notice):
            found.append((i, next(j for j in range(i, len(words)) if len(notice.intersection(words[i:j + 1])) >= 0.9 * len(notice))))
    return [(i, j) for i, j in found if not any((i, j) != (a, b) and i <= a and b <= j for a, b in found)]


def expected(text: str | None) -> tuple:
    words, places, base, labels = words_of(text), [], set(), set()
    for phrase, label in {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}.items():
        wanted = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
        places += at
        base |= {label} if at else set()
    found = [(s, label, spans(s, length, words)) for s, length, label in NOTICE_SETS if len(s.intersection(words)) >= 0.9 * len(s)]
    for s, label, own in found:
        larger = [x for other, _, theirs in found if s < other for x in theirs]
        labels |= {label for i, j in own if not any(a <= i and j <= b for a, b in larger)}
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)))


def test_stored_documents(spark, medium_root):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_root}/documents.parquet").select("doc_id", "text").collect()}
    found = license_scan.scan_licences(spark, medium_root).collect()
    assert len(found) == len(docs)
    for r in found:
        assert tuple(r)[1:7] == expected(docs[r.doc_id]) and 0 <= r.score <= 1
    assert any(r.n_base for r in found)


def test_odd_rows(spark):
    rows = [
        *odd_rows(), (60, "cc by cc by-sa"), (61, "the GNU general  public\nLicense"), (62, "All rights, reserved all rights reserved"),
        (63, "Redistribution and use in source or binary forms, with or without modification, are permitted\n" + prose(3, 500)),
        (64, "Licensed under the Apache License, Version 2.0"), (65, "rights all reserved"),
    ]
    found = license_scan.scan(documents(spark, rows)).select("doc_id", "text", "licence.*").collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[2:8] == expected(r.text), r.text
    by_id = {r.doc_id: r.labels for r in found}
    assert by_id[63] == "bsd" and by_id[64] == "apache-2.0" and by_id[65] == ""


def test_wrapped_and_scattered_notices(spark):
    """Line breaks inside a notice do not hide it, and its words far apart are not one."""
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    both = "Licensed under CC BY-SA 4.0\nLicensed under CC BY 4.0"
    scattered = " ".join(f"{w} {prose(i, 9)}" for i, w in enumerate("Licensed under the Apache License, Version 2.0".split()))
    rows = [(1, mit), (2, bsd), (3, both), (4, scattered), (5, "Licensed under CC BY-SA\n4.0"), (6, "Licensed under the terms of the Apache License, Version 2.0")]
    found = {r.doc_id: r.labels for r in license_scan.scan(documents(spark, rows)).select("doc_id", "licence.labels").collect()}
    assert found == {1: "mit", 2: "bsd", 3: "cc-by,cc-by-4.0,cc-by-sa-4.0", 4: "", 5: "cc-by,cc-by-sa-4.0", 6: "apache-2.0"}


def test_many_notices_in_one_text(spark):
    """An inventory that names a licence on each of 100,000 lines, one of them another one."""
    lines = ["Licensed under CC BY-SA 4.0"] * 100_000
    lines[70_000] = "Licensed under CC BY 4.0"
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(lines[:60_000]))])
    found = {r.doc_id: (r.labels, r.n_base) for r in license_scan.scan(docs).select("doc_id", "licence.*").collect()}
    assert found == {1: ("cc-by,cc-by-4.0,cc-by-sa-4.0", 100_000), 2: ("cc-by,cc-by-sa-4.0", 60_000)}


def test_no_rows(spark):
    assert license_scan.scan(documents(spark, [])).count() == 0
