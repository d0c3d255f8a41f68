"""License detection with ordered signature rules.

Every rule is a regex over the text's words (lower case, one blank between them): a license's name, a sentence
of its text or notice, or its SPDX identifier. A rule only runs on texts that contain its keyword. Of
overlapping detections the one with the higher priority stands, and whatever lies inside it is suppressed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillpoint.llm.spdx_ids import EXCEPTION_IDS, LICENSE_IDS
from tillpoint.llm.texts import per_text, plain_words

#: Phrases whose every occurrence counts, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: label: keyword, the license's name as a regex over words, and its versions
LICENSES = {
    "gpl": ("gpl", r"gplv?", "1 2 3"),
    "gnu-gpl": ("general public licen", r"(?:gnu )?general public licen[cs]e", "1 2 3"),
    "lgpl": ("lgpl", r"lgplv?", "2 2.1 3"),
    "gnu-lgpl": ("esser general public", r"(?:gnu )?lesser general public licen[cs]e", "2.1 3"),
    "agpl": ("agpl", r"agplv?", "1 3"),
    "gnu-agpl": ("affero general", r"(?:gnu )?affero general public licen[cs]e", "1 3"),
    "apache": ("apache", r"apache(?: software)?(?: licen[cs]e)?", "1 1.1 2"),
    "mit": ("mit licen", r"mit licen[cs]e", ""),
    "bsd-2-clause": ("2 clause", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?", ""),
    "bsd-3-clause": ("3 clause", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?", ""),
    "bsd": ("bsd", r"bsd(?: style)? licen[cs]e", ""),
    "mpl": ("mozilla public", r"mozilla public licen[cs]e", "1 1.1 2"),
    "epl": ("eclipse public", r"eclipse public licen[cs]e", "1 2"),
    "cddl": ("common development", r"common development and distribution licen[cs]e", "1 1.1"),
    "cpl": ("common public", r"common public licen[cs]e", "1"),
    "eupl": ("european union public", r"european union public licen[cs]e", "1.1 1.2"),
    "isc": ("isc licen", r"isc licen[cs]e", ""),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[cs]e", ""),
    "boost": ("boost software", r"boost software licen[cs]e", "1"),
    "artistic": ("artistic licen", r"artistic licen[cs]e", "1 2"),
    "unlicense": ("unlicense", r"unlicense", ""),
    "wtfpl": ("wtfpl", r"wtfpl", "1 2"),
    "ofl": ("open font", r"(?:sil )?open font licen[cs]e", "1 1.1"),
    "osl": ("open software licen", r"open software licen[cs]e", "1 2 2.1 3"),
    "afl": ("academic free", r"academic free licen[cs]e", "1.1 2 2.1 3"),
    "odbl": ("open database licen", r"open database licen[cs]e", "1"),
    "psf": ("python software foundation", r"python software foundation licen[cs]e", "2"),
    "php": ("php licen", r"php licen[cs]e", "3 3.01"),
    "ms-pl": ("microsoft public", r"microsoft public licen[cs]e", ""),
    "fdl": ("free documentation", r"(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    "cc0": ("cc0", r"cc0", "1"),
    "cc-by": ("cc by", r"cc by", "1 2 2.5 3 4"),
    "cc-by-sa": ("cc by sa", r"cc by sa", "1 2 2.5 3 4"),
    "cc-by-nc": ("cc by nc", r"cc by nc", "1 2 2.5 3 4"),
    "cc-by-nd": ("cc by nd", r"cc by nd", "1 2 2.5 3 4"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa", "1 2 2.5 3 4"),
    "cc-by-nc-nd": ("cc by nc nd", r"cc by nc nd", "1 2 2.5 3 4"),
    "cc-attribution": ("creative commons", r"creative commons attribution(?: licen[cs]e)?", "1 2 2.5 3 4"),
}
#: Licenses that LICENSES lists under two names.
SAME = {"gnu-gpl": "gpl", "gnu-lgpl": "lgpl", "gnu-agpl": "agpl", "cc-attribution": "cc-by"}

#: Label, priority, keyword and a sentence that only this license's text or notice has; ``~`` stands for up to
#: 15 words, such as a holder's name. Sentences that several licenses share have a lower priority than longer ones.
SENTENCES = (
    ("mit", 10, "to any person obtaining",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files"),
    ("mit-0", 11, "to any person obtaining",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files ~ to deal in the software without restriction ~ ~ ~ to do so the software "
     "is provided"),
    ("isc", 11, "with or without fee",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
     "is hereby granted provided that the above copyright notice and this permission notice appear in all "
     "copies"),
    ("0bsd", 10, "with or without fee",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
     "is hereby granted the software is provided"),
    ("bsd-2-clause", 10, "redistributions in binary form",
     "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
     "following disclaimer in the documentation and or other materials provided with the distribution this "
     "software is provided"),
    ("bsd-3-clause", 10, "redistributions in binary form",
     "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
     "following disclaimer in the documentation and or other materials provided with the distribution (?:3 "
     ")?(?:neither the names? of|the names? of) ~ (?:may not )?be used to endorse or promote products"),
    ("bsd-4-clause", 10, "all advertising materials",
     "all advertising materials mentioning features or use of this software must display the following "
     "acknowledge?ment"),
    ("zlib", 10, "plainly marked as such",
     "altered source versions must be plainly marked as such and must not be misrepresented as being the "
     "original software"),
    ("zlib", 10, "must not be misrepresented",
     "the origin of this software must not be misrepresented you must not claim that you wrote the original "
     "software"),
    ("apache-1.1", 10, "developed by the apache",
     "this product includes software developed by the apache software foundation"),
    ("apache-2", 10, "apache org licenses license 2 0", "apache org licenses license 2 0"),
    ("apache-2", 10, "patent license to make",
     "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
     "irrevocable except as stated in this section patent license to make"),
    ("gpl-1", 10, "general public licen",
     "gnu general public license as published by the free software foundation either version 1"),
    ("gpl-2", 10, "general public licen",
     "gnu general public license(?: version 2)? as published by the free software foundation (?:either "
     ")?version 2"),
    ("gpl-2", 10, "intended to guarantee your",
     "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3", 10, "general public licen",
     "gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("gpl-3", 10, "free copyleft license for",
     "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2", 10, "library general public",
     "gnu library general public license as published by the free software foundation (?:either )?version 2"),
    ("lgpl-2.1", 10, "lesser general public",
     "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-2.1", 10, "specially designated software",
     "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3", 10, "lesser general public",
     "gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-3", 10, "supplemented by the additional",
     "incorporates the terms and conditions of version 3 of the gnu general public license supplemented by the "
     "additional permissions"),
    ("agpl-3", 10, "affero general public",
     "gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("agpl-3", 10, "case of network server",
     "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("fdl", 10, "no invariant sections", "with no invariant sections no front cover texts and no back cover texts"),
    ("mpl-1.1", 10, "mozilla public",
     "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2", 10, "mozilla public",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-1", 10, "eclipse public",
     "the accompanying program is provided under the terms of this eclipse public license agreement"),
    ("epl-1", 10, "epl v10", "eclipse org legal epl v10"),
    ("epl-2", 10, "epl 2 0", "eclipse org legal epl 2 0"),
    ("epl-2", 11, "eclipse public",
     "the accompanying program is provided under the terms of this eclipse public license agreement ~ ~ ~ ~ "
     "initial content distributed"),
    ("cddl", 10, "common development and",
     "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cpl-1", 10, "common public",
     "the accompanying program is provided under the terms of this common public license agreement"),
    ("eupl", 10, "european union public", "this european union public licence ~ applies to the work"),
    ("boost-1", 10, "obtaining a copy of the software and accompanying",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
     "software and accompanying documentation covered by this license"),
    ("boost-1", 10, "license 1 0 txt", "boost org license 1 0 txt"),
    ("artistic-1", 10, "semblance of artistic",
     "such that the copyright holder maintains some semblance of artistic control over the development of the "
     "package"),
    ("artistic-2", 10, "artistic control over",
     "the copyright holder maintains some artistic control over the development of that package"),
    ("unlicense", 10, "unencumbered software",
     "this is free and unencumbered software released into the public domain"),
    ("wtfpl-2", 10, "what the fuck", "you just do what the fuck you want to"),
    ("ofl-1.1", 10, "font software",
     "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("osl-3", 10, "open software licen", "licensed under the open software license version 3 0"),
    ("afl-3", 10, "academic free", "licensed under the academic free license version 3 0"),
    ("odbl-1", 10, "open database licen", "is made available under the open database license"),
    ("psf-2", 10, "python software foundation",
     "this license agreement is between the python software foundation psf and the individual or organization"),
    ("php", 10, "includes php software", "this product includes php software freely available from"),
    ("ms-pl", 10, "governs use of the accompanying",
     "this license governs use of the accompanying software if you use the software you accept this license"),
    ("cc0-1", 10, "publicdomain zero", "creativecommons org publicdomain zero 1 0"),
    ("cc0-1", 10, "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    *((f"cc-{kind}-{version}".removesuffix(".0"), 10, f"licenses {kind}".replace("-", " "),
       f"creativecommons org licenses {kind} {version}".replace("-", " ").replace(".", " "))
      for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
)

#: SPDX names whose labels are called otherwise here.
SPDX_SAME = {"gfdl": "fdl", "bsl": "boost"}
#: Identifiers with a version that start so count anywhere; others only after ``SPDX-License-Identifier``.
PLAIN_IDS = ("gpl", "lgpl", "agpl", "mpl", "epl", "cddl", "eupl", "cpl", "osl", "afl", "ofl", "odbl", "bsl", "gfdl",
             "apsl", "lppl")

#: Priority, certainty and wording around a license's name, the surest first.
WORDINGS = (
    (4, 1.0, r"spdx license identifier {name}"),
    (3, 0.95, r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?"
              r"(?:terms of (?:the )?)?{name}"),
    (2, 0.8, r"{name}"),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    certainty: float
    pattern: re.Pattern


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """One rule per license, version and wording; naming a version ranks above leaving it out."""
    found = []
    for own, (keyword, name, versions) in LICENSES.items():
        for version in [*versions.split(), None]:
            label = SAME.get(own, own) + (f"-{version}" if version else "")
            number = r" (?:v|ver|version )?" + re.escape(version or "").replace(r"\.", " ") + ("" if version and "." in version else "(?: 0)?")
            for priority, certainty, wording in WORDINGS:
                pattern = wording.format(name=name) + (number if version else "")
                found.append(Rule(label, keyword, 2 * priority + bool(version), certainty,
                                  re.compile(rf"(?<= ){pattern}(?= )")))
    for label, priority, keyword, sentence in SENTENCES:
        pattern = sentence.replace("~", "(?:[^ ]+ ){0,15}?[^ ]+")
        found.append(Rule(label, keyword, priority, 0.95, re.compile(rf"(?<= ){pattern}(?= )")))
    for name, label in spdx_labels().items():
        if name.split()[0] in PLAIN_IDS and re.search(r"\d", name):
            found.append(Rule(label, name, 9, 0.9, re.compile(rf"(?<= ){name}(?= )")))
    return sorted(found, key=lambda rule: -rule.priority)


def _id_words(name: str) -> str:
    return b" ".join(plain_words(name.encode())).decode()


@lru_cache(maxsize=1)
def spdx_labels() -> dict[str, str]:
    """The words of every SPDX identifier, the longest first, and its label."""
    labels = {}
    for name in sorted(LICENSE_IDS, key=len, reverse=True):
        label = re.sub(r"(-\d+)\.0(?=-|$)", r"\1", re.sub(r"-only$|-or-later$|\+$", "", name.lower()))
        family, dash, rest = label.partition("-")
        labels[_id_words(name)] = SPDX_SAME.get(family, family) + dash + rest
    return labels


@lru_cache(maxsize=1)
def _spdx_expression() -> tuple[re.Pattern, re.Pattern]:
    """An SPDX expression behind its marker, and one identifier in it."""
    names = [*spdx_labels(), *map(_id_words, EXCEPTION_IDS)]
    one = "(?:" + "|".join(sorted(map(re.escape, names), key=len, reverse=True)) + ")(?= )"
    return re.compile(f"(?<= )spdx license identifier {one}(?: (?:or|and|with) {one})*"), re.compile(f"(?<= ){one}")


def spdx_rules(line: str) -> list[tuple[int, int, Rule]]:
    """Detections of the identifiers that stand behind ``SPDX-License-Identifier``."""
    whole, one = _spdx_expression()
    found = []
    for expression in whole.finditer(line):
        begin = expression.start()  # the first detection includes the marker
        for m in one.finditer(line, begin + len("spdx license identifier"), expression.end() + 1):
            if label := spdx_labels().get(m[0]):
                found.append((begin, m.end(), Rule(label, m[0], 12, 1.0, one)))
            begin = m.end() + 1
    return found


@lru_cache(maxsize=1)
def _keywords() -> list[tuple[str, bytes]]:
    return [(keyword, keyword.encode()) for keyword in sorted({rule.keyword for rule in rules()})]


def standing(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections (begin, end, rule) that lie inside no other of the same or a higher priority; of equal
    places the first by priority and label stands.

    In the order of their places, all that may hold a detection come before it, so the furthest end of each
    priority decides.
    """
    kept: list[tuple[int, int, Rule]] = []
    furthest: dict[int, int] = {}
    for begin, end, rule in sorted(found, key=lambda f: (f[0], -f[1], -f[2].priority, f[2].label)):
        if not any(own >= rule.priority and reach >= end for own, reach in furthest.items()):
            kept.append((begin, end, rule))
            furthest[rule.priority] = end
    return kept


def scan(text: bytes | None) -> tuple:
    """``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``."""
    words = plain_words(text or b"")
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = line.find(sought := f" {phrase} ".encode())
        while at >= 0:
            places.append(at)
            base.add(label)
            at = line.find(sought, at + 1)
    labels, score = set(base), 0.9 if base else 0.0
    awake = {keyword for keyword, sought in _keywords() if sought in line}
    marked = b" spdx license identifier " in line
    if awake or marked:
        readable = line.decode()
        found = spdx_rules(readable) if marked else []
        found += [(*m.span(), rule) for rule in rules() if rule.keyword in awake for m in rule.pattern.finditer(readable)]
        for _, _, rule in standing(found):
            labels.add(rule.label)
            score = max(score, rule.certainty)
    starts = [line.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
    return len(words), len(places), *starts, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and labels of every document (``doc_id``, ``text``).

    ``n_base`` counts the places where one of ``PHRASES`` stands, ``first_word`` and ``last_word`` are the
    smallest and largest word number at which one starts. ``labels`` adds the licenses that the rules find.
    Missing and empty texts have no words and empty labels.
    """
    found = per_text("n_words long, n_base long, first_word long, last_word long, base_labels string, "
                     "labels string, score double", scan)
    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses named in every document of a folder's table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
