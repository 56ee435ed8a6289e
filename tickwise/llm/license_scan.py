"""License notices in texts, recognised by how much a known notice helps to compress them.

Around words that speak of licensing, a text is cut into blocks at blank lines, so a notice wrapped over several
lines or set in comment marks stays whole. A block is compressed twice with Zstandard: alone, and with a template
notice as raw dictionary. Wording taken from the template costs almost nothing the second time, so the templates
are ranked by the bytes they save. The best ones are then compared word by word, which tells notices apart that
differ in a version or a clause only, and gives the exact differences.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of public license notices by SPDX identifier; a license may have several notices.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]

CANDIDATE = r"(?i)licen[cs]e|copyright|permission is|redistribution|public domain|free software|creative commons"
RANKED = 4
SCAN_CHARS = 4096
#: How far a notice may reach from a word that speaks of licensing; longer than any template.
REACH = 1000

_CANDIDATE = re.compile(CANDIDATE)
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_BLANK_LINE = re.compile(r"\n[^\w\n]*(?=\n)")


def wording(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


@dataclass
class Notice:
    """A confirmed notice: its place in the text, and how it differs from the template."""

    begin: int
    end: int
    license: str
    agreement: float
    missing: list[str]
    added: list[str]

    def clearness(self) -> tuple[int, int]:
        return -len(self.missing) - len(self.added), self.end - self.begin


class LicenseMatcher:
    """Ranks the templates for a block of text by compression and confirms the best by their wording."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.templates = [(name, wording(text)) for name, text in templates]
        self.alone = zstandard.ZstdCompressor(level=3)
        self.helped = [
            zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            )
            for _, words in self.templates
        ]

    def notices(self, text: str, agreement: float) -> list[Notice]:
        """All notices in the text that don't overlap, by position."""
        found: list[Notice] = []
        for begin, end in blocks(text):
            words = [(m.start(), m.end(), m[0].lower()) for m in _WORD.finditer(text, begin, end)]
            for notice in sorted(self._in_block(words, agreement), key=lambda n: n.begin):
                if found and notice.begin < found[-1].end:  # seen in two blocks that overlap
                    found[-1] = max(found[-1], notice, key=Notice.clearness)
                else:
                    found.append(notice)
        return found

    def _in_block(self, words: list[tuple[int, int, str]], agreement: float) -> Iterator[Notice]:
        """The clearest notices, then those between them.

        In "licensed under the MIT License or the Apache License", the first two words belong to both notices, so
        they are put before what follows the first.
        """
        parts = [(0, words)]  # how many words at the front are borrowed from the notice before
        while parts:
            borrowed, words = parts.pop()
            at, lead = 0, []
            for notice in self._clearest([w for _, _, w in words], agreement):
                if notice.end <= borrowed:
                    continue
                begin, end = max(notice.begin, borrowed), notice.end
                parts.append((len(lead) if at else borrowed, lead + words[at:begin]))
                opening = [w for _, _, w in words[notice.begin : end]]
                lead = words[notice.begin : notice.begin + opening.index("under") + 1] if "under" in opening else []
                at, notice.begin, notice.end = end, words[begin][0], words[end - 1][1]
                yield notice
            if at:
                parts.append((len(lead), lead + words[at:]))

    def _clearest(self, words: list[str], agreement: float) -> list[Notice]:
        """The notices without any difference, or else the one with the fewest, of equal ones the longest.

        They don't overlap, and are placed by word and in order.
        At least the given share of a template's words must stand there in order, with few words put between.
        """
        data = " ".join(words).encode()
        size = len(self.alone.compress(data))
        saved = [(size - len(c.compress(data))) / len(expected) for c, (_, expected) in zip(self.helped, self.templates)]
        found = []
        for i in sorted(range(len(saved)), key=lambda i: -saved[i])[:RANKED]:
            name, expected = self.templates[i]
            for begin, end in _stretches(expected, words) if saved[i] > 0 else []:
                same = SequenceMatcher(None, expected, words[begin:end], autojunk=False).get_matching_blocks()[:-1]
                held = {k for b in same for k in range(b.a, b.a + b.size)}
                there = {begin + k for b in same for k in range(b.b, b.b + b.size)}
                if len(held) < agreement * len(expected):
                    continue
                first, last = min(there), max(there)
                added = [words[k] for k in range(first, last + 1) if k not in there]
                if len(added) <= max(2, len(expected) // 4):
                    missing = [w for k, w in enumerate(expected) if k not in held]
                    found.append(Notice(first, last + 1, name, len(held) / len(expected), missing, added))
        taken: list[Notice] = []
        for notice in sorted(found, key=Notice.clearness, reverse=True):
            if taken and notice.missing + notice.added:
                break
            at = bisect_left(taken, notice.begin, key=lambda n: n.begin)
            if (at == 0 or taken[at - 1].end <= notice.begin) and (at == len(taken) or notice.end <= taken[at].begin):
                taken.insert(at, notice)
        return taken


def _stretches(expected: list[str], words: list[str]) -> Iterator[tuple[int, int]]:
    """The parts of words where expected may stand: around each run of two or more words that both share."""
    matcher = SequenceMatcher(None, words, expected, autojunk=False)
    open_parts = [(0, len(words))]
    while open_parts:
        begin, end = open_parts.pop()
        run = matcher.find_longest_match(begin, end, 0, len(expected))
        if run.size < 2:
            continue
        slack = max(2, len(expected) // 4)
        yield max(0, run.a - run.b - slack), min(len(words), run.a - run.b + len(expected) + slack)
        open_parts += [(begin, run.a), (run.a + run.size, end)]


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Where the blocks that speak of licensing begin and end, in order.

    A block goes up to the next blank line, but not beyond REACH from a word on licensing. One longer than
    SCAN_CHARS comes in parts that overlap by REACH.
    """
    spans: list[list[int]] = []
    for hit in _CANDIDATE.finditer(text):
        begin, end = max(0, hit.start() - REACH), min(len(text), hit.end() + REACH)
        for blank in _BLANK_LINE.finditer(text, begin, hit.start()):
            begin = blank.end()
        blank = _BLANK_LINE.search(text, hit.end(), end)
        end = blank.start() if blank else end
        if spans and begin < spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([begin, end])
    for begin, end in spans:
        for start in range(begin, max(end - REACH, begin + 1), SCAN_CHARS - REACH):
            yield start, min(start + SCAN_CHARS, end)


def find_licenses(docs: DataFrame, agreement: float = 0.85, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The license notices in docs, one row for each: doc_id, line (from 0), license, agreement, missing, added.

    docs has doc_id and text. Texts are scanned whole; line is where the notice begins. missing and added are
    the words in which the notice differs from the template. Null and empty texts have no notices; repeated
    rows repeat theirs.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LicenseMatcher(templates)
        for batch in batches:
            found = []
            for doc_id, text in batch.itertuples(index=False):
                line = at = 0
                for n in matcher.notices(text, agreement):
                    line, at = line + text.count("\n", at, n.begin), n.begin
                    found.append((doc_id, line, n.license, n.agreement, n.missing, n.added))
            yield pd.DataFrame(found, columns=["doc_id", "line", "license", "agreement", "missing", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, line int, license string, agreement double, missing array<string>, added array<string>"
    )
