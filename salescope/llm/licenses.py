"""Licence scans: ordered signature rules over the words of whole texts.

A text is reduced to its words (A-Z lower-cased, one blank between them). Each rule is a regular
expression over that line and runs only where its keyword is among the words. Detections are
resolved by priority, then length: one that lies inside an accepted detection is suppressed,
unless its rule is marked to be always reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.tables import texts_of

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class LicenseRule:
    """``pattern`` over words joined by one blank; ``keyword`` is a word that every match contains.

    A rule with ``unless`` says too little by itself: it counts only in texts without another label that starts so.
    """

    label: str
    pattern: str
    keyword: str
    priority: int = 1
    confidence: float = 0.9
    always: bool = False
    unless: str | None = None


@dataclass(frozen=True)
class Detection:
    """Words ``start`` to ``end`` (exclusive, from 0) that ``rule`` matched."""

    start: int
    end: int
    rule: LicenseRule


#: Mentions that are reported wherever they stand.
MENTIONS = (
    LicenseRule("mit", "mit license", "license", 0, 0.6, True),
    LicenseRule("apache", "apache license", "apache", 0, 0.6, True),
    LicenseRule("gpl", "general public license", "public", 0, 0.6, True),
)

#: Label; keyword; the licence's name as a pattern over words; its identifier's words.
#: One licence a line; a name without the keyword has a line of its own, which needs no identifier.
FAMILIES = """
apache-2.0; apache; apache (software )?license (version )?(v ?)?2( 0)?; apache 2 0
apache-1.1; apache; apache software license (version )?(v ?)?1 1; apache 1 1
apache-1.0; apache; apache (software )?license (version )?(v ?)?1 0; apache 1 0
mit-0; attribution; mit no attribution( license)?; mit 0
x11; x11; x11 license; x11
isc; isc; isc license; isc
zlib; zlib; zlib( libpng)? license; zlib
unlicense; unlicense; the unlicense; unlicense
wtfpl; wtfpl; wtfpl( license)?( (version )?(v ?)?2)?; wtfpl
0bsd; bsd; (zero clause bsd|bsd zero clause)( license)?; 0bsd
bsd-2-clause; bsd; (simplified bsd|(2|two) clause bsd|bsd (2|two) clause)( license)?; bsd 2 clause
bsd-2-clause; freebsd; freebsd license
bsd-3-clause; bsd; (new bsd|modified bsd|revised bsd|(3|three) clause bsd|bsd (3|three) clause)( license)?; bsd 3 clause
bsd-4-clause; bsd; (original bsd|(4|four) clause bsd|bsd (4|four) clause)( license)?; bsd 4 clause
gpl-1.0; public; general public license (version )?(v ?)?1( 0)?; gpl 1 0( only| or later)?
gpl-2.0; public; general public license (as published by the free software foundation )?(either )?(version )?(v ?)?2( 0)?; gpl 2 0( only| or later)?
gpl-3.0; public; general public license (as published by the free software foundation )?(either )?(version )?(v ?)?3( 0)?; gpl 3 0( only| or later)?
agpl-3.0; affero; affero general public license( (as published by the free software foundation )?(either )?(version )?(v ?)?3( 0)?)?; agpl 3 0( only| or later)?
lgpl-2.0; library; library general public license( (as published by the free software foundation )?(either )?(version )?(v ?)?2( 0)?)?; lgpl 2 0( only| or later)?
lgpl-2.1; lesser; lesser general public license (as published by the free software foundation )?(either )?(version )?(v ?)?2 1; lgpl 2 1( only| or later)?
lgpl-3.0; lesser; lesser general public license (as published by the free software foundation )?(either )?(version )?(v ?)?3( 0)?; lgpl 3 0( only| or later)?
gfdl-1.1; documentation; free documentation license (version )?(v ?)?1 1; gfdl 1 1( only| or later)?
gfdl-1.2; documentation; free documentation license (version )?(v ?)?1 2; gfdl 1 2( only| or later)?
gfdl-1.3; documentation; free documentation license (version )?(v ?)?1 3; gfdl 1 3( only| or later)?
mpl-1.0; mozilla; mozilla public license (version )?(v ?)?1 0; mpl 1 0
mpl-1.1; mozilla; mozilla public license (version )?(v ?)?1 1; mpl 1 1
mpl-2.0; mozilla; mozilla public license (version )?(v ?)?2( 0)?; mpl 2 0
epl-1.0; eclipse; eclipse public license (version )?(v ?)?1 0; epl 1 0
epl-2.0; eclipse; eclipse public license (version )?(v ?)?2( 0)?; epl 2 0
eupl-1.1; union; european union public licen[cs]e (version )?(v ?)?1 1; eupl 1 1
eupl-1.2; union; european union public licen[cs]e (version )?(v ?)?1 2; eupl 1 2
cddl-1.0; distribution; common development and distribution license( (version )?(v ?)?1 0)?; cddl 1 0
cddl-1.1; distribution; common development and distribution license (version )?(v ?)?1 1; cddl 1 1
cpl-1.0; common; common public license( (version )?(v ?)?1 0)?; cpl 1 0
bsl-1.0; boost; boost software license( (version )?(v ?)?1 0)?; bsl 1 0
busl-1.1; business; business source license( (version )?(v ?)?1 1)?; busl 1 1
sspl-1.0; server; server side public license( (version )?(v ?)?1)?; sspl 1 0
elastic-2.0; elastic; elastic license( (version )?(v ?)?2( 0)?)?; elastic 2 0
artistic-1.0; artistic; artistic license (version )?(v ?)?1 0; artistic 1 0
artistic-2.0; artistic; artistic license (version )?(v ?)?2 0; artistic 2 0
afl-3.0; academic; academic free license( (version )?(v ?)?3 0)?; afl 3 0
osl-3.0; open; open software license( (version )?(v ?)?3 0)?; osl 3 0
ofl-1.1; font; (sil )?open font license( (version )?(v ?)?1 1)?; ofl 1 1
psf-2.0; python; python software foundation license( (version )?(v ?)?2)?; (psf|python) 2 0
php-3.01; php; php license( (version )?(v ?)?3 01)?; php 3 01
ruby; ruby; ruby license; ruby
openssl; openssl; openssl license; openssl
postgresql; postgresql; postgresql license; postgresql
ncsa; ncsa; (university of illinois )?ncsa open source license; ncsa
ecl-2.0; educational; educational community license( (version )?(v ?)?2 0)?; ecl 2 0
upl-1.0; universal; universal permissive license( (version )?(v ?)?1 0)?; upl 1 0
ms-pl; microsoft; microsoft public license; ms pl
ms-rl; microsoft; microsoft reciprocal license; ms rl
cecill-2.1; cecill; cecill (free software license agreement )?(version )?(v ?)?2 1; cecill 2 1
mulan-2.0; mulan; mulan permissive software license( (version )?(v ?)?2)?; mulanpsl 2 0
odbl-1.0; database; open (data commons open )?database license( (version )?(v ?)?1 0)?; odbl 1 0
odc-by-1.0; commons; open data commons attribution license( (version )?(v ?)?1 0)?; odc by 1 0
pddl-1.0; dedication; (open data commons )?public domain dedication and license; pddl 1 0
openrail-m; openrail; (creativeml |bigscience )?openrail (m )?license; (creativeml )?openrail m
openrail-m; rail; (creativeml |bigscience )?open rail (m )?license
llama; llama; llama [0-9 ]*community license( agreement)?; llama [0-9 ]*community
ogl-3.0; government; open government licen[cs]e( (version )?(v ?)?3 0)?; ogl uk 3 0
"""

#: Creative Commons: identifier and the words of the licence's name.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(ative)?s?( works)?",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s?( works)?",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Phrases of licence texts and notices that name no licence.
PHRASES = (
    LicenseRule("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby", 3, 0.95),
    LicenseRule("isc", "permission to use copy modify and or distribute this software for any purpose", "permission", 3, 0.95),
    LicenseRule("bsd", "redistribution and use in source and binary forms", "redistribution", 3, 0.9, unless="bsd-"),
    LicenseRule("bsd-2-clause", "other materials provided with the distribution this software is provided by", "materials", 3, 0.9),
    LicenseRule("bsd-3-clause", "neither the name of [^ ]+( [^ ]+){0,12} may be used to endorse or promote products", "endorse", 3, 0.9),
    LicenseRule("zlib", "altered source versions must be plainly marked as such", "altered", 3, 0.9),
    LicenseRule("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", 3, 0.95),
    LicenseRule("cc0-1.0", "cc0( (version )?(v ?)?1 0)?( universal)?", "cc0", 2, 0.9),
    LicenseRule("cc0-1.0", "creative commons zero( (version )?(v ?)?1 0)?( universal)?", "zero", 2, 0.9),
    LicenseRule("public-domain", "(dedicated to|released into|in) the public domain", "domain", 1, 0.7),
    LicenseRule("proprietary", "all rights reserved", "reserved", 1, 0.7, unless=""),
    LicenseRule("proprietary", "(proprietary and confidential|confidential and proprietary)", "proprietary", 1, 0.8),
    LicenseRule("lgpl", "lesser general public license", "lesser", 1, 0.8),
    LicenseRule("bsd", "bsd (style )?license", "bsd", 1, 0.7),
    LicenseRule("creative-commons", "creative commons license", "creative", 1, 0.6),
)


def default_rules() -> list[LicenseRule]:
    """All rules, the more specific first: tags and grants, then names, then mentions."""
    rules = [*MENTIONS, *PHRASES]
    for label, keyword, name, *tags in (line.split("; ") for line in FAMILIES.strip().splitlines()):
        rules += [LicenseRule(label, f"spdx license identifier {tag}", "spdx", 4, 1.0) for tag in tags]
        rules.append(LicenseRule(label, f"(licensed|released|distributed|available) under (the )?(terms of )?(the )?(gnu )?{name}", keyword, 3, 0.95))
        rules.append(LicenseRule(label, f"(gnu )?{name}", keyword, 2, 0.8))
    rules.append(LicenseRule("mit", "spdx license identifier mit", "spdx", 4, 1.0))
    rules.append(LicenseRule("mit", "(licensed|released|distributed|available) under (the )?(terms of )?(the )?mit license", "license", 3, 0.95))
    for kind, name in CREATIVE_COMMONS.items():
        for version in CC_VERSIONS:
            label, tag, number = f"cc-{kind}-{version}", "cc " + kind.replace("-", " "), version.replace(".", " ")
            rules.append(LicenseRule(label, f"{tag} (version )?(v ?)?{number}", "cc", 3, 0.9))
            rules.append(LicenseRule(label, f"creative commons {name} (license )?(version )?(v ?)?{number}", "creative", 3, 0.95))
            rules.append(LicenseRule(label, f"creativecommons org licenses {kind.replace('-', ' ')} {number}", "creativecommons", 4, 1.0))
    return rules


@lru_cache(maxsize=4)
def _by_keyword(rules: tuple[LicenseRule, ...]) -> dict[bytes, list[tuple[re.Pattern, LicenseRule]]]:
    found = defaultdict(list)
    for rule in rules:
        found[rule.keyword.encode()].append((re.compile(rb"(?<![^ ])(?:" + rule.pattern.encode() + rb")(?![^ ])"), rule))
    return dict(found)


def resolve(found: list[Detection]) -> list[Detection]:
    """Detections that stand, by start: none lies inside one of higher priority, or of the same and greater length."""
    kept: list[Detection] = []
    ends: dict[int, int] = {}  # how far the kept ones of each start reach
    longest = max((one.end - one.start for one in found), default=0)
    for one in sorted(found, key=lambda d: (-d.rule.priority, d.start - d.end, d.start, d.rule.label)):
        if one.rule.always or not any(ends.get(start, 0) >= one.end for start in range(one.end - longest, one.start + 1)):
            kept.append(one)
            ends[one.start] = max(ends.get(one.start, 0), one.end)
    labels = {one.rule.label for one in kept}
    weak = {one.rule for one in kept if one.rule.unless is not None and any(label != one.rule.label and label.startswith(one.rule.unless) for label in labels)}
    kept = [one for one in kept if one.rule not in weak]
    return sorted(kept, key=lambda d: (d.start, d.end, d.rule.label))


def scan_text(text: str | None, rules: tuple[LicenseRule, ...]) -> tuple[int, list[Detection]]:
    """The number of words of ``text`` and its detections."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split(b" ")
    words = [word for word in words if word]
    by_keyword = _by_keyword(rules)
    present = by_keyword.keys() & words if not by_keyword.keys().isdisjoint(words) else ()
    if not present:
        return len(words), []
    line, found = b" ".join(words), []
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    for keyword in present:
        for pattern, rule in by_keyword[keyword]:
            for match in pattern.finditer(line):
                start = int(np.searchsorted(blanks, match.start()))
                found.append(Detection(start, start + match[0].count(b" ") + 1, rule))
    return len(words), resolve(found)


def scan_licenses(docs: DataFrame, rules: Iterable[LicenseRule] | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``score`` and ``detections`` (label, start, end, confidence, mention) of every whole text.

    ``start`` and ``end`` (exclusive) count words from 0. ``score`` is the highest confidence, 0
    without detections. Null and empty texts have no words. Repeated rows stay repeated.
    """
    chosen = tuple(rules if rules is not None else default_rules())
    spans = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64()), ("mention", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [scan_text(text.as_py(), chosen) for text in batch["text"]]
            detections = [[{"label": d.rule.label, "start": d.start, "end": d.end, "confidence": d.rule.confidence, "mention": d.rule.always} for d in found] for _, found in scanned]
            scores = [max((d.rule.confidence for d in found), default=0.0) for _, found in scanned]
            yield pa.record_batch([batch["doc_id"], pa.array([n for n, _ in scanned], pa.int64()), pa.array(scores, pa.float64()), pa.array(detections, spans)], ["doc_id", "n_words", "score", "detections"])

    return texts_of(docs).mapInArrow(scan, "doc_id bigint, n_words bigint, score double, detections array<struct<label: string, start: bigint, end: bigint, confidence: double, mention: boolean>>")
