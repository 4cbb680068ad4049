"""License notices in texts, found by ordered signature rules.

A rule is a pattern over a text's words with a label, a priority and keywords. Patterns run only on
texts that hold one of their keywords. Where detections overlap, one that lies inside another of
the same or a higher priority is dropped, so "GNU Lesser General Public License" is not also a GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetrisk.llm import text
from fleetrisk.llm.license_signatures import SIGNATURES

# Phrases whose places are counted: label by phrase.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

VERSION = r"(?: (?:version|v))? ?{}(?: 0)?"
# label, keyword, name of the license as a pattern over lower-case words
NAMES = [
    ("apache-2.0", "apache", r"apache(?: software)?(?: license| licence)?" + VERSION.format("2")),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license| licence)?(?: version)? 1 1"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("mit", "mit", r"(?:mit|expat)(?: x11)? licen[sc]e"),
    ("mit-0", "mit", r"mit (?:no attribution|0)(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:(?:2|two) clause|simplified|freebsd)(?: free)? bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:3|three) clause|new|modified|revised) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:(?:4|four) clause|original) bsd(?: licen[sc]e)?|bsd 4 clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"(?:bsd|berkeley software distribution) licen[sc]e"),
    ("0bsd", "bsd", r"(?:zero clause bsd|0bsd)(?: licen[sc]e)?"),
    ("gpl-2.0", "gnu", r"gnu general public licen[sc]e" + VERSION.format("2")),
    ("gpl-3.0", "gnu", r"gnu general public licen[sc]e" + VERSION.format("3")),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?:v| v| version)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?:v| v| version)? ?3(?: 0)?"),
    ("gpl", "gnu", r"gnu (?:general public licen[sc]e|gpl)"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version)? 2 1"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?:v| v| version)? ?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e" + VERSION.format("3")),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?:v| v| version)? ?3(?: 0)?"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public licen[sc]e(?: version 2)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e" + f"(?:{VERSION.format('3')})?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?:v| v| version)? ?3(?: 0)?"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e(?: version)?(?: 1 [123])?"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e" + VERSION.format("2")),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version)? 1 1"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e" + VERSION.format("2")),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e" + VERSION.format("1")),
    ("cddl-1.0", "distribution", r"common development and distribution licen[sc]e(?: version)?(?: 1 0)?"),
    ("cpl-1.0", "common", r"common public licen[sc]e(?: version)?(?: 1 0)?"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?: version| v)?(?: 1 [12])?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e" + VERSION.format("2")),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?: version)?(?: 1 1)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: licen[sc]e)?"),
    ("psf", "python", r"python(?: software foundation)? licen[sc]e"),
    ("php", "php", r"php licen[sc]e(?: version)?(?: 3 0?1)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("openssl", "openssl", r"openssl(?: ssleay)? licen[sc]e"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e(?: version)?(?: 1 1)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("osl-3.0", "open", r"open software licen[sc]e(?: version| v)?(?: 3 0)?"),
    ("afl-3.0", "academic", r"academic free licen[sc]e(?: version| v)?(?: 3 0)?"),
    ("odbl", "database", r"open (?:data commons open )?database licen[sc]e"),
    ("odc-by", "attribution", r"open data commons attribution licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-sa", "cc", r"cc by sa(?: \d(?: \d)?)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: \d(?: \d)?)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: \d(?: \d)?)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: \d(?: \d)?)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: \d(?: \d)?)?"),
    ("cc-by", "creative", r"creative commons attribution(?: \d(?: \d)?)?(?: international)?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: \d(?: \d)?)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: \d(?: \d)?)?"),
    ("cc", "creative", r"creative commons(?: licen[sc]e)?"),
]
# Words before a name that make it a statement of the license, not a mention.
_STATED = re.compile(rb"(?:spdx license identifier|under|subject to)(?: the)?(?: terms of)?(?: the)? $")
STATED, NAMED = 80, 50
# Notices that name no license: label, priority, keyword, pattern.
NOTICES = [
    ("mit", 75, "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", 75, "hereby", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", 75, "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", 76, "endorse", r"neither the name of .{1,80}? may be used to endorse or promote products"),
    ("gpl", 75, "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("zlib", 75, "altered", r"altered source versions must be plainly marked as such"),
    ("public-domain", 60, "domain", r"(?:in|into|to) the public domain"),
    ("proprietary", 60, "confidential", r"proprietary and confidential|confidential and proprietary"),
    ("no-redistribution", 55, "reproduced", r"may not be reproduced(?: or distributed)? without"),
    ("copyright", 20, "copyright", r"copyright(?: c)? (?:19|20)\d\d"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern


@cache
def license_rules() -> list[Rule]:
    """All rules, strongest first: signatures of license texts, notices, and the names of licenses."""
    lines = (line.split(" | ") for line in SIGNATURES.strip().splitlines())
    found = [(label, int(priority), keyword, pattern) for label, priority, keyword, pattern in lines] + NOTICES
    found += [(label, NAMED, keyword, name) for label, keyword, name in NAMES]
    found.sort(key=lambda r: -r[1])
    return [Rule(label, priority, keyword.encode(), re.compile(rf"(?<!\S)(?:{pattern})(?!\S)".encode()))
            for label, priority, keyword, pattern in found]


def strength(words: bytes, first: int, rule: Rule) -> int:
    """Priority of a detection; a name counts more where the text states it as its license."""
    stated = rule.priority == NAMED and _STATED.search(words, max(first - 60, 0), first)
    return STATED if stated else rule.priority


def detect(rules: list[Rule], words: bytes) -> list[tuple[int, int, Rule]]:
    """Detections in words joined by single spaces, without those inside an equal or stronger one.

    Rules come strongest first. `firsts` and `lasts` hold the outermost detections so far, both ascending,
    so the widest one that begins before another is found by bisection.
    """
    kept: list[tuple[int, int, Rule]] = []
    firsts: list[int] = []
    lasts: list[int] = []
    for _, equals in groupby(rules, key=lambda rule: rule.priority):
        found = [(*match.span(), rule) for rule in equals if rule.keyword in words for match in rule.pattern.finditer(words)]
        for first, last, rule in sorted(found, key=lambda d: (d[0], -d[1])):
            at = bisect_right(firsts, first)
            if at and lasts[at - 1] >= last:
                continue
            kept.append((first, last, rule))
            begin, end = bisect_left(firsts, first), bisect_right(lasts, last)
            firsts[begin:max(begin, end)], lasts[begin:max(begin, end)] = [first], [last]
    return sorted(kept, key=lambda d: d[:2])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find license notices in each document.

    Per row of `documents` (doc_id, text; other columns are ignored) returns doc_id, n_words,
    n_base (places of the phrases in `PHRASES`), first_word and last_word (smallest and largest
    start of these, null without any), base_labels, labels (those and the rules' own; both sorted
    and joined by commas) and score (priority of the strongest detection, from 0 to 1). Null and
    empty texts have no words and no labels.
    """
    phrases = {label: re.compile(rf"(?<!\S){phrase}(?!\S)".encode()) for phrase, label in PHRASES.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = license_rules()
        keywords = re.compile(b"|".join(sorted({r.keyword for r in rules} | {
            p.split()[-2].encode() for p in PHRASES})))
        for batch, data, bounds in text.slices(batches):
            data = text.LOWER[data]
            starts, ends, rows = text.words(data, bounds, text.WORD_BYTES)
            whole = data.tobytes()
            out = []
            for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                places, base, labels, score = [], set(), set(), 0.0
                if keywords.search(whole, first, last):
                    spans = zip(starts[rows[i]:rows[i + 1]].tolist(), ends[rows[i]:rows[i + 1]].tolist())
                    words = b" ".join([whole[a:b] for a, b in spans])
                    lengths = ends[rows[i]:rows[i + 1]] - starts[rows[i]:rows[i + 1]] + 1
                    begins = np.cumsum(lengths) - lengths
                    for label, pattern in phrases.items():
                        found = np.searchsorted(begins, [m.start() for m in pattern.finditer(words)]).tolist()
                        places += found
                        base |= {label} if found else set()
                    kept = detect(rules, words)
                    labels = {rule.label for _, _, rule in kept}
                    score = max([strength(words, first, rule) / 100 for first, _, rule in kept] + [0.5] * bool(base), default=0.0)
                out.append((len(places), min(places, default=None), max(places, default=None),
                            ",".join(sorted(base)), ",".join(sorted(base | labels)), score))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(rows)), *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
