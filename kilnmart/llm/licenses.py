"""License notices in texts, found by ordered signature rules.

Texts are compared as lower-case words, so case, line breaks and punctuation
do not matter. Every license has a rule for each way notices are phrased (an
SPDX line, a grant, a versioned title, a web address, a bare name). Licenses
that are often pasted without their title are known by the wording of their
body. A rule is tried only on texts that hold one of its keywords. Overlapping findings are settled
by order: a finding is dropped when it lies inside one of a stronger or equal
rule. The score is that of the strongest finding that stays.

Beside the rules, exact phrases are counted at every place they stand.

Defined cases: a missing, empty or wordless text has no findings and score 0;
repeated rows are scanned each; an empty table gives no rows.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kilnmart.llm.text import map_texts, strings, whole_texts

# License phrases counted at every place, with the label they give.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Label, keywords of which every notice holds one, name as a regular expression
# over words, version ("" for none), SPDX identifier in words.
LICENSES = [
    ("mit", "mit", "mit", "", "mit"),
    ("mit-0", "mit", "mit no attribution", "", "mit 0"),
    ("apache-1.1", "apache", "apache(?: software)?", "1 1", "apache 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?", "2(?: 0)?", "apache 2 0"),
    ("gpl-1.0", "general public|gpl", "(?:gnu )?(?:general public|gpl)", "1(?: 0)?", "gpl 1 0"),
    ("gpl-2.0", "general public|gpl", "(?:gnu )?(?:general public|gpl)", "2(?: 0)?", "gpl 2 0"),
    ("gpl-3.0", "general public|gpl", "(?:gnu )?(?:general public|gpl)", "3(?: 0)?", "gpl 3 0"),
    ("lgpl-2.0", "general public|lgpl", "(?:gnu )?(?:library general public|lgpl)", "2(?: 0)?", "lgpl 2 0"),
    ("lgpl-2.1", "general public|lgpl", "(?:gnu )?(?:lesser general public|lgpl)", "2 1", "lgpl 2 1"),
    ("lgpl-3.0", "general public|lgpl", "(?:gnu )?(?:lesser general public|lgpl)", "3(?: 0)?", "lgpl 3 0"),
    ("agpl-1.0", "affero|agpl", "affero general public", "1(?: 0)?", "agpl 1 0"),
    ("agpl-3.0", "affero|agpl", "(?:gnu )?(?:affero general public|agpl)", "3(?: 0)?", "agpl 3 0"),
    ("gfdl-1.2", "free", "(?:gnu )?free documentation", "1 2", "gfdl 1 2"),
    ("gfdl-1.3", "free", "(?:gnu )?free documentation", "1 3", "gfdl 1 3"),
    ("mpl-1.1", "mozilla|mpl", "(?:mozilla public|mpl)", "1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla|mpl", "(?:mozilla public|mpl)", "2(?: 0)?", "mpl 2 0"),
    ("epl-1.0", "eclipse|epl", "(?:eclipse public|epl)", "1(?: 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse|epl", "(?:eclipse public|epl)", "2(?: 0)?", "epl 2 0"),
    ("cddl-1.0", "common development|cddl", "(?:common development and distribution|cddl)", "1(?: 0)?", "cddl 1 0"),
    ("cddl-1.1", "common development|cddl", "(?:common development and distribution|cddl)", "1 1", "cddl 1 1"),
    ("eupl-1.1", "european union|eupl", "(?:european union public|eupl)", "1 1", "eupl 1 1"),
    ("eupl-1.2", "european union|eupl", "(?:european union public|eupl)", "1 2", "eupl 1 2"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)", "", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new bsd|bsd 3 clause|3 clause bsd|modified bsd)", "", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)", "", "bsd 4 clause"),
    ("bsd", "bsd", "bsd", "", "bsd"),
    ("0bsd", "bsd", "(?:zero clause bsd|0bsd)", "", "0bsd"),
    ("isc", "isc", "isc", "", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?", "", "zlib"),
    ("bsl-1.0", "boost", "boost software", "1(?: 0)?", "bsl 1 0"),
    ("unlicense", "unlicense", "unlicense", "", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "", "wtfpl"),
    ("sspl-1.0", "server side|sspl", "(?:server side public|sspl)", "1(?: 0)?", "sspl 1 0"),
    ("artistic-1.0", "artistic", "artistic", "1(?: 0)?", "artistic 1 0"),
    ("artistic-2.0", "artistic", "artistic", "2(?: 0)?", "artistic 2 0"),
    ("python-2.0", "python|psf", "(?:python software foundation|psf)", "2(?: 0)?", "python 2 0"),
    ("ofl-1.1", "open", "(?:sil )?open font", "1 1", "ofl 1 1"),
    ("odbl-1.0", "open", "open database", "1(?: 0)?", "odbl 1 0"),
    ("ms-pl", "microsoft", "microsoft public", "", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal", "", "ms rl"),
    ("postgresql", "postgresql", "postgresql", "", "postgresql"),
    ("openssl", "openssl", "openssl", "", "openssl"),
    ("php-3.01", "php", "php", "3 01", "php 3 01"),
    ("cc0-1.0", "cc0", "cc0", "1(?: 0)?", "cc0 1 0"),
] + [
    (
        f"cc-{kind}" + (f"-{major}.0" if major else ""),
        "cc by|creative commons",
        f"(?:cc {words}|creative commons {names})",
        f"{major}(?: 0)?" if major else "",
        f"cc {words} {major} 0" if major else f"cc {words}",
    )
    for kind, words, names in [
        ("by", "by", "attribution"),
        ("by-sa", "by sa", "attribution share ?alike"),
        ("by-nd", "by nd", "attribution no ?deriv(?:ative)?s?"),
        ("by-nc", "by nc", "attribution non ?commercial"),
        ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
        ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
    ]
    for major in (2, 3, 4, None)
] + [
    # Families named without a version; a longer finding with one hides these.
    ("apache", "apache", "apache(?: software)?", "", "apache"),
    ("gpl", "general public|gpl", "(?:gnu )?(?:general public|gpl)", "", "gpl"),
    ("lgpl", "general public|lgpl", "(?:gnu )?(?:lesser general public|library general public|lgpl)", "", "lgpl"),
    ("agpl", "affero|agpl", "(?:gnu )?(?:affero general public|agpl)", "", "agpl"),
    ("mpl", "mozilla|mpl", "(?:mozilla public|mpl)", "", "mpl"),
    ("epl", "eclipse|epl", "(?:eclipse public|epl)", "", "epl"),
    ("sspl", "server side|sspl", "(?:server side public|sspl)", "", "sspl"),
]

UNDER = r"under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
# Words after a bare name which show that it means an institute or a program.
OTHER_SENSE = (
    r"(?! (?:supervision|guidance|press|professors?|researchers?|research|labs?|laboratory|students?|"
    r"university|institute|media|direction|management|rules|conditions|control|server|foundation)\b)"
)
# How notices are phrased, with the score of a finding.
NOTICES = [
    (r"spdx licen[cs]e identifier {spdx}(?: only| or later)?", 1.0),
    (
        r"(?:licen[cs]ed|released|distributed|published|provided|available|redistribute it) "
        + UNDER
        + r"{name}(?: licen[cs]e)?(?:{version})"
        + OTHER_SENSE,
        0.95,
    ),
    # The second of two licenses.
    (
        r"licen[cs]ed " + UNDER + r"\S+(?: \S+){{0,6}}? (?:and|or) (?:under )?(?:the )?{name}(?: licen[cs]e)?(?:{version})"
        + OTHER_SENSE,
        0.85,
    ),
    (r"{name} licen[cs]ed?(?:{version})", 0.8),
    (r"(?:opensource org|spdx org|creativecommons org|choosealicense com) licen[cs]es {spdx}", 0.8),
    (r"licen[cs]e (?:is )?(?:the )?{name}(?:{version})", 0.6),
]

# Without a verb before it, only a name with its version tells a license.
LATER = r"(?:or (?:any )?(?:later|newer)|only)"
VERSIONED_NOTICES = [
    (r"{name}(?: licen[cs]e)?(?:{version}) " + LATER, 0.7),
    (UNDER + r"{name}(?: licen[cs]e)?(?:{version})", 0.4),
]

# Any words between two parts of one license body, up to the next body's start.
GAP = r"(?:(?! this software is provided by| redistribution and use in| permission is hereby granted) \S+)*?"
GRANTED = "permission is hereby granted free of charge to any person"
REDISTRIBUTION = "redistribution and use in source and binary forms"
DISCLAIMED = GAP + " this software is provided by"
BODY_SCORE = 0.9
# Wording of license bodies: label, opening words, what follows as a regular
# expression. Of two that overlap, the first wins.
BODIES = [
    ("mit-0", f"{GRANTED} obtaining a copy", f"{GAP} is furnished to do so the software is provided as is"),
    ("bsl-1.0", f"{GRANTED} or organization obtaining a copy", ""),
    ("mit", f"{GRANTED} obtaining a copy", ""),
    ("bsd-4-clause", REDISTRIBUTION, f"{GAP} all advertising materials mentioning features{DISCLAIMED}"),
    ("bsd-3-clause", REDISTRIBUTION, f"{GAP} be used to endorse or promote products{DISCLAIMED}"),
    ("bsd-2-clause", REDISTRIBUTION, DISCLAIMED),
    ("bsd", REDISTRIBUTION, ""),
    (
        "isc",
        "permission to use copy modify and",
        "(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "permission to use copy modify and",
        "(?: or)? distribute this software for any purpose with or without fee is hereby granted the software",
    ),
    (
        "postgresql",
        "permission to use copy modify and",
        " distribute this software and its documentation for any purpose without fee and without a written agreement",
    ),
    ("zlib", "altered source versions must be plainly marked as such", ""),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
    ("cc0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain", ""),
] + [
    (f"{short}-{major}.0", f"gnu {name} license as published by the free software foundation", f" (?:either )?version {major}")
    for short, name, versions in [
        ("gpl", "general public", (1, 2, 3)),
        ("lgpl", "lesser general public", (3,)),
        ("lgpl", "library general public", (2,)),
        ("agpl", "affero general public", (3,)),
    ]
    for major in versions
] + [
    (f"cc-{kind.replace(' ', '-')}-{major}.0", f"cc {kind} {major} 0", "")
    for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
    for major in (2, 3, 4)
]

# Every rule needs one of these.
HINTS = "|".join(
    ["licen[cs]", f"[0-9] {LATER} ", f"{UNDER}(?:{'|'.join(name for _, _, name, _, _ in LICENSES)})", *sorted({b[1] for b in BODIES})]
)


class Rule(NamedTuple):
    order: int
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    score: float


class Finding(NamedTuple):
    start: int
    end: int
    label: str
    score: float


def signature_rules() -> list[Rule]:
    """One rule for each license and notice, and for each body; lower ``order`` wins."""
    found = [(BODY_SCORE, [(label, (opening,), opening + rest)]) for label, opening, rest in BODIES]
    for notice, score in [*NOTICES, *VERSIONED_NOTICES]:
        level = []
        for label, keywords, name, version, spdx in LICENSES:
            if version or (notice, score) not in VERSIONED_NOTICES:
                versioned = f" ?v(?:ersion)? ?{version}| {version}" if version else ""
                needed = (spdx,) if "{spdx}" in notice else tuple(keywords.split("|"))
                level.append((label, needed, notice.format(name=name, version=versioned, spdx=spdx)))
        found.append((score, level))
    return [
        Rule(order, label, keywords, re.compile(f"(?<= ){text}(?= )"), score)
        for order, (score, level) in enumerate(sorted(found, key=lambda f: -f[0]))
        for label, keywords, text in level
    ]


def findings_in(words: str, rules: list[Rule]) -> list[Finding]:
    """What the rules find in words between single spaces, after suppression."""
    found = [
        (rule.order, m.start(), m.end(), rule.label, rule.score)
        for rule in rules
        if any(keyword in words for keyword in rule.keywords)
        for m in rule.pattern.finditer(words)
    ]
    kept: list[Finding] = []
    starts: list[int] = []
    reach: list[int] = []  # furthest end among the kept findings up to each start
    for order in sorted({f[0] for f in found}):
        level = sorted((f for f in found if f[0] == order), key=lambda f: (f[1], -f[2], f[3]))
        furthest = -1
        for _, start, end, label, score in level:
            at = bisect_right(starts, start)
            if end > furthest and not (at and reach[at - 1] >= end):
                kept.append(Finding(start, end, label, score))
            furthest = max(furthest, end)
        kept.sort()
        starts = [f.start for f in kept]
        reach = list(accumulate((f.end for f in kept), max))
    return kept


def scan(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``.

    Columns: doc_id, n_words, n_base (places of the exact phrases), first_word
    and last_word (the smallest and largest such place), base_labels, labels
    (with those of the rules; both sorted and comma-joined), score.
    """
    rules = signature_rules()
    is_word = np.zeros(256, bool)
    is_word[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.ascii_lower(batch["text"])
        raw, offsets = strings(texts)
        inside = is_word[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        starts = offsets[:-1][np.diff(offsets) > 0]
        begins[starts] = inside[starts]
        n_words = np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])
        # Only ASCII bytes become spaces, so the texts stay valid.
        spaced = pa.py_buffer(np.where(inside, raw, np.uint8(ord(" "))))
        texts = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), spaced])
        hinted = pc.match_substring_regex(texts, HINTS.replace(" ", " +")).to_numpy(zero_copy_only=False)
        rows = [(0, None, None, "", "", 0.0)] * len(texts)
        for i in np.flatnonzero(hinted):
            rows[i] = _notices(texts[int(i)].as_py(), rules)
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words), *columns],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        whole_texts(docs, "doc_id"),
        find,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def _notices(text: str, rules: list[Rule]) -> tuple:
    """What a text of words between spaces holds."""
    words = f" {re.sub(' +', ' ', text).strip(' ')} "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = number = 0
        for match in re.finditer(f"(?<= ){phrase}(?= )", words):
            number += words.count(" ", at, match.start())
            at = match.start()
            places.append(number - 1)
            base.add(label)
    found = findings_in(words, rules)
    labels = base | {f.label for f in found}
    score = max((f.score for f in found), default=0.0)
    ends = (min(places), max(places)) if places else (None, None)
    return len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score
