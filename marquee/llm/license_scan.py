"""Find licence notices in documents by an exact set-similarity join with notice templates.

A text holds a notice when enough of the notice's distinct words stand within a
window a little longer than the notice; line breaks do not matter. Words are
ordered by how many documents have them, rarest first. A text that meets a
template's threshold must have one of the template's first few words in that
order, so only such texts are compared, and only as long as the words left over
can still reach the threshold. Windows are looked at in the texts that remain.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.texts import as_bytes, words_of
from marquee.sources.tables import read_table

CONTAINMENT = 0.9
EXTRA_WORDS = 4  # that may stand among those of a notice, as in 'under the terms of the'
#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices, each looked for in windows of about its length.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "licensed under the GNU General Public License, version 2": "gpl-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "subject to the terms of the Mozilla Public License, version 2.0": "mpl-2.0",
}
RESULT = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


class Templates:
    """Word sets of templates, indexed by their rarest words."""

    def __init__(self, texts: list[str], containment: float, frequency: dict[bytes, int]):
        self.windows = [len(words_of(x.encode())) + EXTRA_WORDS for x in texts]
        self.sets = [frozenset(words_of(x.encode())) for x in texts]
        self.need = [math.ceil(containment * len(x) - 1e-9) for x in self.sets]
        ordered = sorted(frozenset().union(*self.sets), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(ordered)}
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for t, words in enumerate(self.sets):
            for at, word in enumerate(sorted(words, key=self.rank.__getitem__)[:len(words) - self.need[t] + 1]):
                self.prefixes.setdefault(word, []).append((t, at))
        self.rare = frozenset(self.prefixes)

    def matches(self, words: set[bytes]) -> dict[int, float]:
        """The templates that a text with these words may contain, with the share of their words it has."""
        own = sorted(self.rank.keys() & words, key=self.rank.__getitem__)
        shared: Counter[int] = Counter()
        for at, word in enumerate(own):
            for t, place in self.prefixes.get(word, ()):
                left = min(len(own) - at, len(self.sets[t]) - place)
                if len(own) >= self.need[t] and shared[t] + left >= self.need[t]:
                    shared[t] += 1
        found = {t: len(self.sets[t] & words) for t in shared}
        return {t: n / len(self.sets[t]) for t, n in found.items() if n >= self.need[t]}

    def find(self, words: list[bytes]) -> dict[int, float]:
        """The templates found in windows of a text, with the largest share of their words that one window has.

        A template is left out where it only occurs inside another one that has all its words.
        """
        found = {t: self._spans(t, words) for t in self.matches(set(words))}
        larger = {t: [found[u][0] for u in found if self.sets[t] < self.sets[u]] for t in found}
        return {t: share for t, (spans, share) in found.items() if any(not any(_holds(x, *span) for x in larger[t]) for span in spans)}

    def _spans(self, t: int, words: list[bytes]) -> tuple[list[tuple[int, int]], float]:
        """The shortest runs of words that have enough of a template, and the largest share in a window."""
        own = [(i, w) for i, w in enumerate(words) if w in self.sets[t]]
        held: Counter[bytes] = Counter()
        spans, most, first = [], 0, 0
        for n, (last, word) in enumerate(own):
            held[word] += 1
            while last - own[first][0] >= self.windows[t]:
                gone = own[first][1]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
                first += 1
            if len(held) < self.need[t]:
                continue
            most, seen = max(most, len(held)), set()
            for start, word in reversed(own[first:n + 1]):
                seen.add(word)
                if len(seen) == self.need[t]:
                    break
            if not spans or start > spans[-1][0]:
                spans.append((start, last))
        return spans, most / len(self.sets[t])


def _holds(spans: list[tuple[int, int]], first: int, last: int) -> bool:
    """Whether one of the spans, whose starts and ends both rise, has all words from ``first`` to ``last``."""
    at = bisect_right(spans, first, key=lambda x: x[0])
    return at > 0 and last <= spans[at - 1][1]


def word_frequencies(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """How many of all documents have each of the given words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                counts.update(words.intersection(words_of(text.as_buffer().to_pybytes())))
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    totals = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in totals.collect()}  # at most one row per template word


def _places(words: list[bytes], phrase: str) -> list[int]:
    """Where the words of a phrase stand consecutively, counted in words."""
    text, wanted, found = b" " + b" ".join(words) + b" ", b" " + phrase.encode() + b" ", []
    at, seen, word = text.find(wanted), 0, 0
    while at >= 0:
        word += text.count(b" ", seen, at)
        found.append(word)
        seen = at
        at = text.find(wanted, at + 1)
    return found


def scan(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Add to every row what licences its text names, as a struct column ``licence``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (places of the fixed
    phrases); ``base_labels``; ``labels``, with those of contained notices; and
    ``score``, the largest share of a notice found. A null text counts as empty:
    no words, no labels, score 0. An empty table gives no rows.
    """
    notices = NOTICES if notices is None else notices
    every = frozenset(w for x in [*PHRASES, *notices] for w in words_of(x.encode()))
    frequency = word_frequencies(docs, every)
    phrases, templates = Templates(list(PHRASES), 1.0, frequency), Templates(list(notices), containment, frequency)
    fields = StructType.fromDDL(RESULT)

    def licences(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            words = words_of(text.as_buffer().to_pybytes())
            rare = (phrases.rare | templates.rare).intersection(words)
            places, base, labels, score = [], set(), set(), 0.0
            if rare & phrases.rare:
                for t in phrases.matches(set(words)):
                    phrase, label = list(PHRASES.items())[t]
                    if found := _places(words, phrase):
                        places += found
                        base.add(label)
                        score = 1.0
            if rare & templates.rare:
                for t, share in templates.find(words).items():
                    labels.add(list(notices.values())[t])
                    score = max(score, share)
            rows.append({
                "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
                "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | labels)), "score": score})
        kinds = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
        return pa.array(rows, pa.struct([(f.name, kinds[f.dataType.simpleString()]) for f in fields]))

    return docs.withColumn("licence", F.arrow_udf(licences, fields)("text"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Which licences every stored document names, and where."""
    return scan(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "licence.*")
