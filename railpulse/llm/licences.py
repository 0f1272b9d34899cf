"""Find licence notices in texts by patience alignment.

Text and template are compared word by word. Words that occur once in both are
anchors; the longest run of anchors in the same order is kept, and the gaps
between them are aligned in the same way. The share of the template's words
found is its coverage. Words that tell licences apart must all be found. Only stretches of a text that hold enough words of the
template are aligned; no other stretch could reach the coverage asked for.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import texts
from railpulse.storage import table_path

COVERAGE = 0.8
FOUND = "array<struct<licence: string, coverage: double, start: int, end: int>>"



def _gnu(name: str, version: str) -> list[str]:
    """Notices of a version of a GNU licence."""
    return [
        f"This work is licensed under the {{GNU {name}, version {version}}}",
        f"Licensed under the {{GNU {name} v{version}}}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}}} as "
        f"published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}}} as "
        f"published by the Free Software Foundation, {{version {version}}} of the License.",
    ]


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the Creative Commons licences that ask for attribution."""
    terms = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives"}
    terms |= {"BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
    return {
        f"CC-{short}-{version}": [
            f"Licensed under {{CC {short} {version}}}",
            f"Licensed under {{CC-{short}-{version}}}",
            f"This work is licensed under a {{Creative Commons Attribution{long} {version}}} {scope} License",
            f"{{Creative Commons Attribution{long} {version}}} {scope} License",
        ]
        for short, long in terms.items()
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    }


#: The wording of common notices, by SPDX identifier ("BSD" if the notice doesn't say which). A notice must have the
#: words in braces, which tell licences and versions apart, with nothing between them.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": ["Licensed under the {Apache License, Version 2.0}", "Licensed under the {Apache License 2.0}"],
    "BSD": ["Released under the {BSD License}"],
    "BSD-2-Clause": ["Released under the {BSD 2-Clause} License", "Released under the {2-Clause BSD} License"],
    "BSD-3-Clause": ["Released under the {BSD 3-Clause} License", "Released under the {3-Clause BSD} License"],
    "CC0-1.0": ["Released under {CC0 1.0}", "This work is dedicated to the public domain under {CC0 1.0} Universal"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": ["Released under the {ISC License}"],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": [
        "Released under the {MIT License}",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"],
} | _creative_commons()



def _marks(name: str) -> list[str]:
    """The short marks that source files carry for a licence: its SPDX line and, for GNU licences, their identifiers alone."""
    family, _, version = name.partition("-")
    if family not in ("AGPL", "GPL", "LGPL"):
        return [f"{{SPDX-License-Identifier: {name}}}"]
    names = [name, f"{name}-only", f"{name}-or-later", f"{name}+"]
    alone = [*names, f"{family}v{version.removesuffix('.0')}"]
    return [f"{{SPDX-License-Identifier: {n}}}" for n in names] + [f"{{{n}}}" for n in alone]


#: Whole licences, marked in the same way.
FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in files("railpulse.llm").joinpath("licence_texts").iterdir()
    if file.name.endswith(".txt")
}
TEMPLATES = {
    name: [*NOTICES.get(name, []), *(_marks(name) if name != "BSD" else []), *[text for full, text in FULL_TEXTS.items() if full == name]]
    for name in sorted(NOTICES | FULL_TEXTS)
}

_EDGE = np.zeros(256, bool)
_EDGE[[ord(c) for c in ".,;:!?\"'()[]{}<>*#/"]] = True


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lower-cased words without marks at their ends, with start, end and the first of each text."""
    data = texts.lowered(data)
    starts, ends, first = texts.words(data, bounds)
    outer = starts.copy(), ends.copy()
    for _ in range(3):
        starts = starts + ((ends - starts > 1) & _EDGE[data[starts]])
        ends = ends - ((ends - starts > 1) & _EDGE[data[ends - 1]])
    return texts.word_hashes(data, starts, ends), *outer, first


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the pairs, ascending in the first place, that also ascends in the second."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, at) in enumerate(pairs):
        pile = bisect_left(tops, at)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(at)
            piles.append(i)
        else:
            tops[pile], piles[pile] = at, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of places with equal words, ascending in both.

    Equal words at both ends of a gap are paired first. A gap without words that
    are unique on both sides stays open.
    """
    found, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {word: i for i, word in enumerate(template[c:d], c) if there[word] == 1}
        anchors = _rising([(i, places[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in places])
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def _stretches(hits: np.ndarray, size: int, least: int) -> list[tuple[int, int]]:
    """Stretches of twice the template's size that hold ``least`` of its words, from one hit to the next free one."""
    out, at = [], 0
    while at + least <= len(hits):
        if hits[at + least - 1] - hits[at] < 2 * size:
            end = int(np.searchsorted(hits, hits[at] + 2 * size))
            out.append((int(hits[at]), int(hits[end - 1]) + 1))
        at += 1
    return out


def _template(wording: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word hashes of a wording, and the places of the words in each pair of braces."""
    parts = [part.encode() for part in re.split("[{}]", wording)]
    data = np.frombuffer(b"".join(parts), np.uint8)
    words, starts, _, _ = _words(data, np.array([0, len(data)]))
    edges = np.cumsum([0, *map(len, parts)])
    return words, [np.flatnonzero((starts >= a) & (starts < b)) for a, b in zip(edges[1::2], edges[2::2])]


def _runs(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Places where the words of ``phrase`` follow each other."""
    at = np.flatnonzero(words[: max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at


def _named(pairs: list[tuple[int, int]], phrases: list[np.ndarray]) -> bool:
    """Whether the words of each phrase are aligned, with nothing between them."""
    place = {k: i for i, k in pairs}
    return all(place.get(k, -1) == place.get(phrase[0], -2) + n for phrase in phrases for n, k in enumerate(phrase.tolist()))


def finder(templates: dict[str, list[str]], coverage: float):
    """A function from texts to the notices in them."""
    known, phrases = [], []
    for name, wordings in templates.items():
        for wording in wordings:
            words, marked = _template(wording)
            known.append((name, words))
            phrases.append(marked)

    every = np.unique(np.concatenate([t for _, t in known]))
    #: Per template: how often it has each word, and how many of its words must be found.
    counts = np.stack([(t[:, None] == every).sum(axis=0) for _, t in known])
    least_found = np.ceil(coverage * counts.sum(axis=1)).astype(int)

    def notices(words: np.ndarray, likely: np.ndarray) -> list[tuple[str, float, int, int]]:
        found = []
        for i in likely:
            (name, template), least = known[i], int(least_found[i])
            named = [_runs(words, template[phrase]) for phrase in phrases[i]]
            if not all(map(len, named)):
                continue
            hits = np.flatnonzero(np.isin(words, template))
            free_from = 0
            for start, end in _stretches(hits, len(template), least):
                if start < free_from or not all(((at >= start) & (at < end)).any() for at in named):
                    continue
                if np.isin(template, words[start:end]).sum() < least:
                    continue
                pairs = align(words[start:end].tolist(), template.tolist())
                if len(pairs) >= least and _named(pairs, phrases[i]):
                    found.append((name, len(pairs) / len(template), start + pairs[0][0], start + pairs[-1][0] + 1))
                    free_from = found[-1][3]
        # A whole licence also holds shorter wordings of its notice.
        inside = [any(n == m and a <= c and d <= b and (a, b) != (c, d) for m, _, a, b in found) for n, _, c, d in found]
        return [note for note, within in zip(found, inside) if not within]

    def find(column: pa.Array) -> pa.Array:
        out = []
        for data, bounds in texts.pieces(column):
            hashes, starts, ends, first = _words(data, bounds)
            place = np.minimum(np.searchsorted(every, hashes), len(every) - 1)
            hit = every[place] == hashes
            has = np.zeros((len(bounds) - 1, len(every)), np.int64)
            has[texts.row_of(first)[hit], place[hit]] = 1
            likely = has @ counts.T >= least_found
            for row, (i, j) in enumerate(zip(first, first[1:])):
                notes = notices(hashes[i:j], np.flatnonzero(likely[row])) if likely[row].any() else []
                spans = [(n, c, int(starts[i + a] - bounds[row]), int(ends[i + b - 1] - bounds[row])) for n, c, a, b in notes]
                out.append([dict(zip(("licence", "coverage", "start", "end"), s)) for s in sorted(spans, key=lambda s: (s[2], -s[1], s[0]))])
        kind = pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return find


def licence_notices(text: Column, templates: dict[str, list[str]] = TEMPLATES, coverage: float = COVERAGE) -> Column:
    """Notices in a text by position: licence, coverage of the wording, first byte and end. Null and empty texts have none."""
    return F.arrow_udf(finder(templates, coverage), FOUND)(text.cast("string"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, licence (of the best covered notice, else null), its coverage, and all notices."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    rows = docs.select("doc_id", licence_notices(F.col("text")).alias("notices"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["coverage"].alias("coverage"), n["licence"].alias("licence"))))
    return rows.select("doc_id", best["licence"].alias("licence"), F.coalesce(best["coverage"], F.lit(0.0)).alias("coverage"), "notices")
