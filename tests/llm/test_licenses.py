import re
import textwrap

from haulmetrics.llm import licenses

PLACES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# notices made up for this test
TEXTS = ["CC-BY cc by, CC  by", "xcc by", "all rights reserved all rights reserved. General\nPUBLIC license", None, "",
         "éall rights reserved", "cc by2", "so it is Licensed under the apache license version 2.0 today",
         "Licensed under the Apache", "free of charge, permission is hereby granted to any person obtaining a copy of this "
         "software and its associated documentation"]


def plain(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in PLACES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({l for _, l in found}))


def shares(text, notices):
    """The largest share of each notice's words within a stretch of twice its length."""
    held = re.findall(r"[^\W_]+", text.lower())
    for label, notice in notices.items():
        words = re.findall(r"[^\W_]+", notice.lower())
        stretches = (set(held[i:i + 2 * len(words)]) for i in range(len(held)))
        yield label, max((len(set(words) & s) / len(set(words)) for s in stretches), default=0)


def test_phrases_and_notices_equal_a_plain_search(spark, docs):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(100 + r.doc_id, r.text, 1) for r in docs.collect()]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string, label int")).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        r, want = found[i], plain(text)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        best = [(label, share) for label, share in shares(text or "", licenses.NOTICES) if share >= licenses.CONTAINMENT]
        held = " ".join(re.findall(r"[^\W_]+", (text or "").lower()))
        short = {label for label, forms in licenses.SHORT_FORMS.items() if any(f" {form} " in f" {held} " for form in forms)}
        assert r.labels == ",".join(sorted({label for label, _ in best} | short | set(filter(None, want[4].split(",")))))
        assert r.score == (1 if want[1] or short else max([s for _, s in best], default=0))


def test_short_forms_name_their_licence_only(spark):
    # notices made up for this test
    texts = {"Released under the MIT License.": "mit", "Released under the Apache License,\nVersion 2.0.": "apache-2.0",
             "Available under the BSD 3-Clause License.": "bsd", "Licence: CC BY-SA 4.0": "cc-by,cc-by-sa",
             "Distributed under the GNU GPL.": "gpl-work", "Covered by the MPL 2.0.": "mpl-2.0", "Photos: CC BY-NC": "cc-by,cc-by-nc",
             "The photos were released into the public domain.": "public-domain", "Released under the usual license.": "",
             "The summit licensed nothing.": ""}
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(texts.values())
    assert [r.score for r in found] == [float(bool(label)) for label in texts.values()]


def test_wrapped_notices_are_found_wherever_they_begin(spark):
    long = ("bsd", "gpl-notice", "mit", "mpl-2.0")
    rows = []
    for before in range(0, 90, 7):
        for label in long:
            lines = textwrap.wrap("word " * before + licenses.NOTICES[label] + " word" * (before % 40), 70)
            rows.append((len(rows), "\n".join(f" * {line}" for line in lines), label))
    found = licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string, label string")).orderBy("doc_id").collect()
    for r, (_, text, label) in zip(found, rows, strict=True):
        assert label in r.labels.split(",") and r.score == 1, text
        assert not set(r.labels.split(",")) & set(long) - {label}


def test_words_strewn_over_a_long_line_make_no_notice(spark):
    # prose made up for this test
    line = ("this report is free for all who want to read it at home or at work and the new software was released last year "
            "after many months of tests in which people from several towns took part so that most faults were found and mended "
            "before it went into a public test where the domain name is new and easy to remember")
    rows = [(1, line), (2, f"{line} {licenses.NOTICES['public-domain']} {line}")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in found] == [("", 0), ("public-domain", 1)]


def test_no_documents(no_docs):
    assert licenses.scan(no_docs).count() == 0
