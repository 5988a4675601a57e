"""Licence places against a search for every phrase at every word."""

import random
import re

from shelfwise.llm import licence_scan
from shelfwise.llm.licence_scan import NAMES, NOTICES

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, label string, found int"


def notice(label):
    return max((x.text for x in NOTICES if x.label == label), key=len)


def test_names_are_found_wherever_they_stand(spark):
    r = random.Random(1)
    parts = ["MIT License", "mit", "license", "Apache-License,", "apache", "GNU General\nPublic License", "general public", "public license", "the", "ß😀", "2.0"]
    texts = [" ".join(r.choices(parts, k=r.choice([1, 5, 60]))) for _ in range(150)] + [None, "", " \n", "mitlicense", "MIT  (license) MIT LICENSE", "license " * 50_000 + "mit license"]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)] + [(None, "mit license", None, None)] * 2, DOCS)
    found = licence_scan.scan_licences(docs, (*NAMES, *NOTICES)).collect()
    assert sum(x.doc_id is None for x in found) == 2
    for x in found:
        text = "mit license" if x.doc_id is None else texts[x.doc_id] or ""
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = []
        for n, name in enumerate(NAMES):
            phrase = name.text.split()
            want += [(n, name.label, i, i + len(phrase) - 1, 1.0) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        assert x.n_words == len(words)
        assert [tuple(p) for p in x.found if p.licence < len(NAMES)] == want
    assert licence_scan.scan_licences(docs.limit(0), NAMES).count() == 0


def test_notices_survive_new_line_breaks_and_small_changes(spark):
    prose = "some words about nothing in particular that stand around a notice " * 4
    mit = notice("mit")
    texts = {
        "whole": prose + mit + prose,
        "reflowed": prose + re.sub(r" (\w+ \w+) ", r"\n * \1 ", mit),
        "changed": prose + mit.replace("and associated documentation files", "with its manual"),
        "twice": mit + prose * 3 + mit,
        "torn": "Permission is hereby granted, free of charge. " + prose * 3 + " deal in the Software without restriction",
        "other": prose + notice("bsd") + " " + notice("isc"),
        "words only": " ".join(sorted(mit.split())),
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {name: row.found for name, row in zip(texts, sorted(licence_scan.scan_licences(docs, NOTICES).collect(), key=lambda x: x.doc_id))}
    labels = {name: [p.label for p in places] for name, places in found.items()}
    assert labels == {"whole": ["mit"], "reflowed": ["mit"], "changed": ["mit"], "twice": ["mit", "mit"], "torn": [], "other": ["bsd", "isc"], "words only": []}
    assert found["whole"][0].share > 0.999 > found["changed"][0].share > 0.8
    assert found["whole"][0].first_word == 44


def test_rarity_counts_every_text(spark):
    docs = spark.createDataFrame([("MIT license",), ("a license",), (None,), ("license license",)], "text string").repartition(3)
    rarity = licence_scan.count_rarity(docs, NAMES[:1])
    assert rarity[b"license"] < rarity[b"mit"] and round(rarity[b"mit"], 6) == 0.916291
