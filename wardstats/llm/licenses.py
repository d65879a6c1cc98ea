"""Find licences named in documents.

Every licence has keywords, a pattern for its name and one for its address.
Each is used in several forms (tag, address, grant, plain mention), which
gives some hundreds of ordered patterns.  A pattern runs only on texts that
hold its keywords.  Where detections overlap, the form with the higher priority
wins, then the longer span; a detection that lies inside a winner is dropped.

Matching ignores the case of A-Z.  Null and empty texts have no licences.
Repeated rows are scanned alike, and other columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.text_blocks import TextBlock, byte_class, map_texts

# Licence tag; keywords; pattern of the name; pattern of the address.  A match
# of the name holds every keyword, or every one of a set where | parts sets.
# Keywords are single words, as any white space may stand between words.
LICENSES = r"""
mit; mit licen|expat licen; (the )?mit licen[cs]e|expat licen[cs]e; opensource\.org/licenses?/mit
mit-0; mit; mit no attribution( licen[cs]e)?|mit-0; opensource\.org/licenses?/mit-0
apache-1.1; apache; apache (software )?licen[cs]e,? (version |v ?)?1\.1; apache\.org/licenses/license-1\.1
apache-2.0; apache; apache (software )?licen[cs]e,? (version |v ?)?2(\.0)?|apache[- ]2(\.0)?; apache\.org/licenses/license-2\.0
apache; apache; apache (software )?licen[cs]e; apache\.org/licenses/?
gpl-1.0; general public licen; gnu general public licen[cs]e,? (version |v ?)1; gnu\.org/licenses/old-licenses/gpl-1\.0
gpl-2.0; general public licen; (gnu )?general public licen[cs]e,? (version |v ?)?2(\.0)?; gnu\.org/licenses/(old-licenses/)?gpl-2\.0
gpl-3.0; general public licen; (gnu )?general public licen[cs]e,? (version |v ?)?3(\.0)?; gnu\.org/licenses/gpl-3\.0
gpl; general public licen; (gnu )?general public licen[cs]e; gnu\.org/licenses/gpl
gpl-2.0; gpl; (gnu )?gpl[- ]?(version |v ?)?2(\.0)?; gnu\.org/copyleft/gpl-2
gpl-3.0; gpl; (gnu )?gpl[- ]?(version |v ?)?3(\.0)?; gnu\.org/copyleft/gpl-3
lgpl-2.0; library general public licen; (gnu )?library general public licen[cs]e; gnu\.org/licenses/(old-licenses/)?lgpl-2\.0
lgpl-2.1; lesser general public licen; (gnu )?lesser general public licen[cs]e,? (version |v ?)?2\.1; gnu\.org/licenses/(old-licenses/)?lgpl-2\.1
lgpl-3.0; lesser general public licen; (gnu )?lesser general public licen[cs]e,? (version |v ?)?3(\.0)?; gnu\.org/licenses/lgpl-3\.0
lgpl; lesser general public licen; (gnu )?lesser general public licen[cs]e; gnu\.org/licenses/lgpl
lgpl; lgpl; (gnu )?lgpl([- ]?v?[23](\.[01])?)?; gnu\.org/copyleft/lesser
agpl-3.0; affero; (gnu )?affero general public licen[cs]e(,? (version |v ?)?3(\.0)?)?; gnu\.org/licenses/agpl
agpl-3.0; agpl; (gnu )?agpl([- ]?v?3(\.0)?)?; gnu\.org/licenses/agpl-3\.0
gfdl; free documentation; (gnu )?free documentation licen[cs]e; gnu\.org/licenses/fdl
bsd-2-clause; bsd; (simplified|freebsd|2[- ]clause|two[- ]clause) bsd( licen[cs]e)?|bsd[- ]2[- ]clause; opensource\.org/licenses?/bsd-2-clause
bsd-3-clause; bsd; (new|modified|revised|3[- ]clause|three[- ]clause) bsd( licen[cs]e)?|bsd[- ]3[- ]clause; opensource\.org/licenses?/bsd-3-clause
bsd-4-clause; bsd; (original|old|4[- ]clause|four[- ]clause) bsd( licen[cs]e)?|bsd[- ]4[- ]clause; spdx\.org/licenses/bsd-4-clause
0bsd; bsd; (zero[- ]clause|0[- ]clause) bsd( licen[cs]e)?|0bsd; opensource\.org/licenses?/0bsd
bsd; bsd; bsd([- ]style)? licen[cs]e; opensource\.org/licenses?/bsd
mpl-1.1; mozilla; mozilla public licen[cs]e,? (version |v ?)?1\.1; mozilla\.org/mpl/1\.1
mpl-2.0; mozilla; mozilla public licen[cs]e(,? (version |v ?)?2(\.0)?)?; mozilla\.org/(en-us/)?mpl/2\.0
epl-1.0; eclipse; eclipse public licen[cs]e,? (version |v ?)?1(\.0)?; eclipse\.org/legal/epl-v10
epl-2.0; eclipse; eclipse public licen[cs]e(,? (version |v ?)?2(\.0)?)?; eclipse\.org/legal/epl-(v20|2\.0)
cddl-1.0; common development; common development and distribution licen[cs]e; opensource\.org/licenses?/cddl
cpl-1.0; common public; common public licen[cs]e; opensource\.org/licenses?/cpl
ecl-2.0; educational community; educational community licen[cs]e; opensource\.org/licenses?/ecl-2\.0
eupl-1.2; european union; european union public licen[cs]e; joinup\.ec\.europa\.eu/\S*eupl
osl-3.0; open software; open software licen[cs]e; opensource\.org/licenses?/osl-3\.0
afl-3.0; academic free; academic free licen[cs]e; opensource\.org/licenses?/afl-3\.0
artistic-1.0; artistic; artistic licen[cs]e,? (version |v ?)?1(\.0)?; opensource\.org/licenses?/artistic-1
artistic-2.0; artistic; artistic licen[cs]e(,? (version |v ?)?2(\.0)?)?; opensource\.org/licenses?/artistic-2
isc; isc; isc licen[cs]e; opensource\.org/licenses?/isc
zlib; zlib; zlib(/libpng)? licen[cs]e; opensource\.org/licenses?/zlib
bsl-1.0; boost; boost software licen[cs]e; boost\.org/license_1_0
unlicense; unlicen; the unlicen[cs]e; unlicense\.org
wtfpl; do what the f; do what the f\S+ you want to public licen[cs]e; wtfpl\.net
psf-2.0; python|psf; python software foundation licen[cs]e|psf licen[cs]e; docs\.python\.org/\S*license
php-3.01; php; php licen[cs]e; php\.net/license
ruby; ruby; ruby('s)? licen[cs]e; ruby-lang\.org/\S*license
w3c; w3c; w3c (software )?(notice and )?licen[cs]e; w3\.org/consortium/legal
ncsa; ncsa; (university of illinois/)?ncsa open source licen[cs]e; opensource\.org/licenses?/ncsa
postgresql; postgresql; postgresql licen[cs]e; opensource\.org/licenses?/postgresql
openssl; openssl; openssl licen[cs]e; openssl\.org/source/license
ofl-1.1; open font; (sil )?open font licen[cs]e; scripts\.sil\.org/ofl
ms-pl; microsoft; microsoft public licen[cs]e; opensource\.org/licenses?/ms-pl
ms-rl; microsoft; microsoft reciprocal licen[cs]e; opensource\.org/licenses?/ms-rl
bsl-1.1; business source; business source licen[cs]e; mariadb\.com/bsl11
sspl-1.0; server side; server side public licen[cs]e; mongodb\.com/licensing/server-side
elastic-2.0; elastic; elastic licen[cs]e; elastic\.co/licensing/elastic-license
cc0-1.0; cc0; cc0([- ]1\.0)?( universal)?; creativecommons\.org/publicdomain/zero
cc-by-nc-nd; cc; cc[- ]by[- ]nc[- ]nd([- ]?\d\.\d)?; creativecommons\.org/licenses/by-nc-nd
cc-by-nc-sa; cc; cc[- ]by[- ]nc[- ]sa([- ]?\d\.\d)?; creativecommons\.org/licenses/by-nc-sa
cc-by-nc; cc; cc[- ]by[- ]nc([- ]?\d\.\d)?; creativecommons\.org/licenses/by-nc
cc-by-nd; cc; cc[- ]by[- ]nd([- ]?\d\.\d)?; creativecommons\.org/licenses/by-nd
cc-by-sa; cc; cc[- ]by[- ]sa([- ]?\d\.\d)?; creativecommons\.org/licenses/by-sa
cc-by; cc; cc[- ]by([- ]?\d\.\d)?; creativecommons\.org/licenses/by
cc-by; creative commons; creative commons attribution( \d\.\d)?( international)?( licen[cs]e)?; creativecommons\.org/licenses
odbl-1.0; open database|odbl; open database licen[cs]e|odbl; opendatacommons\.org/licenses/odbl
odc-by-1.0; open data commons; open data commons attribution licen[cs]e; opendatacommons\.org/licenses/by
pddl-1.0; public domain dedication; public domain dedication and licen[cs]e; opendatacommons\.org/licenses/pddl
public-domain; public domain; (dedicated to|released into|in) the public domain; creativecommons\.org/publicdomain/mark
proprietary; rights reserved; all rights reserved; $.^
"""

GRANT = r"(licen[cs]ed|released|distributed|published|available|made available|provided) under (the )?(terms of )?(the )?"
# How a licence can appear: priority, confidence, keywords (or the licence's
# own) and pattern, where {tag}, {name} and {url} are the licence's.
FORMS = (
    (4, 1.0, "spdx-license-identifier", r"spdx-license-identifier:[ \t]*{tag}(?![\w.-])"),
    (3, 1.0, "/", r"(https?://)?(www\.)?({url})(/[\w./-]*)?"),
    (2, 0.95, "", GRANT + r"({name})(?!\w)"),
    (1, 0.8, "", r"(?<!\w)({name})(?!\w)"),
)

# Phrases that label a text wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
WORD = byte_class(bytes(i for i in range(128) if not chr(i).isalnum()))
_SPACED = bytes(i if WORD[i] else 32 for i in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    confidence: float
    keywords: tuple[tuple[bytes, ...], ...]  # a text must hold all words of one set
    pattern: re.Pattern


def _any_space(pattern: str) -> str:
    """Let a space between words match any run of white space, and an optional one none too."""
    spaces = {" ": r"\s+", " ?": r"\s*", "[- ]": r"(?:-|\s+)"}
    return re.sub(r"\[[^]]*\]| \??", lambda part: spaces.get(part[0], part[0]), pattern)


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All patterns, highest priority first, in the table's order within it."""
    made = []
    for priority, confidence, extra, form in FORMS:
        for line in LICENSES.strip().splitlines():
            tag, keyword, name, url = (part.strip() for part in line.split("; "))
            pattern = form.replace("{tag}", re.escape(tag)).replace("{name}", name).replace("{url}", url)
            if priority == 3:  # some addresses are a host alone
                extra = " ".join(part for part in ("/", "licen" if "/licenses" in url else ".") if part in url)
            keywords = tuple(tuple(part.encode().split()) for part in (extra or keyword).split("|"))
            made.append(Rule(tag, priority, confidence, keywords,
                             re.compile(_any_space(pattern).encode())))
    return tuple(made)


def detect(text: bytes) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) in lower-cased ``text``, by start."""
    present: dict[tuple[tuple[bytes, ...], ...], bool] = {}
    found = []
    for rule in rules():
        if rule.keywords not in present:
            present[rule.keywords] = any(all(word in text for word in words) for words in rule.keywords)
        if present[rule.keywords]:
            found += [(*m.span(), rule) for m in rule.pattern.finditer(text)]
    # Best first.  No kept span contains another, so starts and ends both rise
    # and two look-ups tell whether a detection nests with a kept one.
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    starts, ends, kept = [], [], []
    for start, end, rule in found:
        at = bisect_right(starts, start)
        if not (at and ends[at - 1] >= end or at < len(ends) and ends[at] <= end):
            starts.insert(at, start)
            ends.insert(at, end)
            kept.append((start, end, rule))
    return sorted(kept, key=lambda d: d[:2])


def phrase_places(text: bytes) -> list[tuple[int, str]]:
    """Word number and label of each place where a phrase of ``PHRASES`` stands."""
    if b"license" not in text:
        return []
    words = text.translate(_SPACED).split()
    last = {phrase.encode().split()[-1] for phrase in PHRASES}
    places = []
    for i, word in enumerate(words):
        if word in last:
            for phrase, label in PHRASES.items():
                parts = phrase.encode().split()
                start = i + 1 - len(parts)
                if start >= 0 and words[start:i + 1] == parts:
                    places.append((start, label))
    return places


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Phrase places and detections of each row.

    ``phrases`` holds (word, label), ``licenses`` holds (label, from_byte,
    to_byte, confidence) with byte offsets into the UTF-8 text.
    """
    def scan(block: TextBlock) -> pa.RecordBatch:
        lower = block.lower().tobytes()
        texts = [lower[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        phrases = [[{"word": w, "label": l} for w, l in phrase_places(t)] for t in texts]
        licenses = [[{"label": r.label, "from_byte": a, "to_byte": b, "confidence": r.confidence}
                     for a, b, r in detect(t)] for t in texts]
        return pa.record_batch({
            "doc_id": block.rows["doc_id"],
            "n_words": block.words(WORD).counts,
            "phrases": pa.array(phrases, pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()}))),
            "licenses": pa.array(licenses, pa.list_(pa.struct({
                "label": pa.string(), "from_byte": pa.int64(), "to_byte": pa.int64(),
                "confidence": pa.float64()})))})

    return map_texts(
        documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), "text", scan,
        "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, licenses "
        "array<struct<label: string, from_byte: long, to_byte: long, confidence: double>>")
