import re

import pytest

from kilnmart.llm.licenses import PHRASES, findings_in, scan, signature_rules

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT License.": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "available under the terms of the Mozilla Public\nLicense v2.0": "mpl-2.0",
    "Released under the GPL 3.0": "gpl-3.0",
    "Distributed under GPLv3": "gpl-3.0",
    "distributed under MIT": "mit",
    "under Creative\nCommons Attribution 4.0": "cc-by-4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "mit",
    "Redistribution and use in source and binary forms, with or without\n * modification": "bsd",
    "Redistribution and use in source and binary forms are permitted provided that: 1. Redistributions "
    "of source code must retain this notice. THIS SOFTWARE IS PROVIDED BY THE AUTHORS": "bsd-2-clause",
    "Redistribution and use in source and binary forms are permitted provided that: 1. Neither the name of "
    "the owner may be used to endorse or promote products. THIS SOFTWARE IS PROVIDED BY THE AUTHORS": "bsd-3-clause",
}

# Further notices, with all labels that they give.
MORE_NOTICES = {
    "licensed under the GNU GPL": ["gpl"],
    "licensed under the LGPL": ["lgpl"],
    "It is MIT licensed": ["mit"],
    "GPL v2 or later": ["gpl-2.0"],
    "CC BY-SA 4.0": ["cc-by-sa-4.0"],
    "Server Side Public License": ["sspl"],
    "SPDX-License-Identifier: BSL-1.0": ["bsl-1.0"],
    "dual licensed under MIT and Apache 2.0": ["apache-2.0", "mit"],
    "the artist was released under mit supervision": [],
    "an apache server runs under the hood, or later": [],
    "Redistribution and use in source and binary forms are permitted. " + "further terms " * 400
    + "THIS SOFTWARE IS PROVIDED BY THE AUTHORS": ["bsd-2-clause"],
}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("notice", NOTICES)
def test_notices(notice):
    words = f" {' '.join(words_of('Intro. ' + notice + ' More'))} "
    found = findings_in(words, signature_rules())
    assert [f.label for f in found] == [NOTICES[notice]]


def test_every_notice_is_found_in_whole_texts(spark):
    texts = [f"Intro. {notice} More" for notice in NOTICES] + ["An umbrella is held under mitigating clouds."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (set(r.labels.split(",")) - set(r.base_labels.split(",")), r.score > 0) for r in scan(docs).collect()}
    for i, label in enumerate(NOTICES.values()):
        assert found[i][1] and found[i][0] <= {label}, texts[i]
    assert found[len(NOTICES)] == (set(), False)


def test_labels_of_further_notices(spark):
    texts = [f"Intro. {notice}. More" for notice in MORE_NOTICES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [",".join(labels) for labels in MORE_NOTICES.values()]


def test_suppression_equals_brute_force():
    rules = signature_rules()
    for notice in [*NOTICES, *MORE_NOTICES, " ".join([*NOTICES, *MORE_NOTICES])]:
        words = f" {' '.join(words_of(notice))} "
        found = [(r.order, m.start(), -m.end(), r.label) for r in rules for m in r.pattern.finditer(words)]
        kept = []
        for order, start, end, label in sorted(found):
            if not any(s <= start and -end <= -e for _, s, e, _ in kept):
                kept.append((order, start, end, label))
        assert sorted((s, -e, label) for _, s, e, label in kept) == sorted(f[:3] for f in findings_in(words, rules))


def test_base_places_equal_brute_force(spark, odd_texts):
    texts = odd_texts + list(NOTICES) + ["MIT-license mit LICENSE, mit licenses é mit_license", "mit license " * 4000, "summit license", "a license to mit"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in scan(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, places, labels = words_of(text), [], set()
        for phrase, label in PHRASES.items():
            p = phrase.split()
            at = [k for k in range(len(words)) if words[k : k + len(p)] == p]
            places += at
            labels |= {label} if at else set()
        r = got[i]
        ends = (min(places), max(places)) if places else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), *ends), text
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert scan(docs.limit(0)).count() == 0
