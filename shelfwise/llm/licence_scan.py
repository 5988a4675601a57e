"""Licence notices in texts, found through a positional index of rare words.

The index lists, for each word of the known licences, where it stands in each of
them. How rare a word is (its inverse document frequency) is counted over the
whole corpus. A text that holds the rarest word of a licence's key phrases is
looked at closer:

1. The rarest of its words that the licence has, too, are looked up.
2. Each pair of a place in the text and one in the licence gives a start of the
   licence in the text. Starts on which the words agree are candidates. A short
   phrase must agree word for word; a notice may have some words more or less.
3. A candidate counts if all key phrases stand there, and enough of the licence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

#: Maps A-Z to a-z, keeps digits, a-z and all bytes beyond ASCII, and turns the rest into blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Words that are looked up for a licence, the rarest first.
RARE_WORDS = 8
#: A licence with more words may be reflowed: its start may shift by this many words.
SHORT, SHIFT = 6, 12
#: The share of a licence that a text must hold, words weighed by their rarity.
LEAST_SHARE = 0.6


@dataclass(frozen=True)
class Licence:
    """A notice or phrase, and the phrases without which it doesn't count (by default all of it)."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


#: Names of licences. Wherever one stands, its licence applies.
NAMES = (
    Licence("mit", "mit license"),
    Licence("apache", "apache license"),
    Licence("gpl", "general public license"),
)

#: Short forms of other licences, and the opening or essential part of public notices.
NOTICES = (
    Licence("lgpl", "lesser general public license"),
    Licence("agpl", "affero general public license"),
    Licence("mpl", "mozilla public license"),
    Licence("bsd", "bsd license"),
    Licence("isc", "isc license"),
    Licence("cc", "creative commons attribution"),
    Licence("cc", "cc by"),
    Licence("cc-noncommercial", "cc by nc"),
    Licence("cc-noncommercial", "creative commons attribution noncommercial"),
    Licence(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Licence(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        ("except in compliance with the license", "apache org licenses"),
    ),
    Licence(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ("gnu general public license", "free software foundation"),
    ),
    Licence(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        ("redistribution and use in source and binary forms", "with or without modification"),
    ),
    Licence(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted",),
    ),
    Licence(
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
        ("released into the public domain",),
    ),
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def find_phrase(words: Sequence[bytes], phrase: list[bytes]) -> int:
    """Where a phrase first stands in some words, or -1."""
    row = b" %s " % b" ".join(words)
    at = row.find(b" %s " % b" ".join(phrase))
    return at if at < 0 else row.count(b" ", 0, at)


@dataclass
class Index:
    """Licences with the places of their words, and the rarity of these words."""

    licences: Sequence[Licence]
    rarity: dict[bytes, float]
    texts: list[list[bytes]] = field(init=False)
    keys: list[list[list[bytes]]] = field(init=False)
    postings: dict[bytes, dict[int, list[int]]] = field(init=False)
    anchors: dict[bytes, list[int]] = field(init=False)

    def __post_init__(self) -> None:
        self.texts = [words_of(x.text) for x in self.licences]
        self.keys = [[words_of(k) for k in x.keys or (x.text,)] for x in self.licences]
        self.postings, self.anchors = {}, {}
        for number, (text, keys) in enumerate(zip(self.texts, self.keys)):
            for place, word in enumerate(text):
                self.postings.setdefault(word, {}).setdefault(number, []).append(place)
            self.anchors.setdefault(self.rarest({w for k in keys for w in k})[0], []).append(number)

    def rarest(self, words: set[bytes]) -> list[bytes]:
        return sorted(words, key=lambda w: (-self.rarity.get(w, math.inf), w))

    def find(self, words: list[bytes]) -> list[tuple[int, int, int, float]]:
        """Number, first and last word, and share of each licence in a text, each place on its own."""
        near = self.anchors.keys() & words
        if not near:
            return []
        places = defaultdict(list)
        for i, word in enumerate(words):
            if word in self.postings:
                places[word].append(i)
        places = {word: np.array(at) for word, at in places.items()}
        found = []
        for number in sorted(n for word in near for n in self.anchors[word]):
            found += self._places(number, words, places)
        return found

    def _places(self, number: int, words: list[bytes], places: dict[bytes, np.ndarray]) -> list[tuple[int, int, int, float]]:
        text, different = self.texts[number], set(self.texts[number])
        exact = len(text) <= SHORT
        width = 1 if exact else SHIFT
        rare = self.rarest({w for w in different if w in places})[:RARE_WORDS]
        cells = []
        for word in rare:
            cell = np.unique(np.subtract.outer(places[word], self.postings[word][number]) // width)
            cells.append(cell if exact else np.union1d(cell, cell - 1))  # a start near a border counts on both sides
        cells, agree = np.unique(np.concatenate(cells), return_counts=True)
        cells = cells[agree >= len(different) if exact else 2 * agree >= len(rare)].tolist()
        if exact:
            return [(number, c, c + len(text) - 1, 1.0) for c in cells if words[c : c + len(text)] == text]
        found, free = [], 0
        for cell in cells:
            start = max(free, (cell - 1) * width)
            near = words[start : (cell + 3) * width + len(text)]
            keys = [find_phrase(near, key) for key in self.keys[number]]
            if min(keys) < 0:
                continue
            weights = {w: self.rarity.get(w, 1.0) + 0.1 for w in different}
            share = sum(weights[w] for w in weights.keys() & near) / sum(weights.values())
            if share >= LEAST_SHARE:
                last = max(k + len(key) for k, key in zip(keys, self.keys[number]))
                found.append((number, start + min(keys), start + last - 1, share))
                free = start + last
        return found


def count_rarity(docs: DataFrame, licences: Sequence[Licence]) -> dict[bytes, float]:
    """The inverse document frequency of each word of the licences, counted over all texts of ``docs``."""
    wanted = {w for x in licences for w in words_of(x.text)}

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys([*wanted, b""], 0)  # the empty word counts all texts
        for batch in batches:
            found[b""] += batch.num_rows
            for text in batch.column(0):
                for word in wanted.intersection(words_of(text.as_py())):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    parts = docs.select("text").mapInArrow(counts, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r.word): r.n for r in parts.collect()}  # as many rows as the licences have words
    total = found.pop(b"", 0)
    return {word: math.log((total + 1) / (n + 1)) for word, n in found.items()}


FOUND = "doc_id bigint, n_words bigint, found array<struct<licence:int,label:string,first_word:bigint,last_word:bigint,share:double>>"


def scan_licences(docs: DataFrame, licences: Sequence[Licence]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its number of words and all places of licences, with the share of the licence that stands there.

    ``licence`` is the position in ``licences``. A null text counts as empty;
    texts without a licence have an empty list. Words count from 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tuple(licences), count_rarity(docs, licences)))
    places = pa.list_(pa.struct([("licence", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(*shared.value)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                found.append([(n, index.licences[n].label, a, b, s) for n, a, b, s in index.find(words)])
            named = [[dict(zip(("licence", "label", "first_word", "last_word", "share"), x)) for x in f] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(named, places)], names=["doc_id", "n_words", "found"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, FOUND)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents: where their names stand (``base``), and all labels with the best share of a notice."""
    found = scan_licences(read(spark, data_dir, "documents", "doc_id", "text"), (*NAMES, *NOTICES))
    named = F.filter("found", lambda x: x["licence"] < len(NAMES))
    found = found.withColumn("named", named)
    starts = F.transform("named", lambda x: x["first_word"])

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
