"""Finding licence texts and notices by conditional compression.

Text that repeats a template compresses far better when the template is given as a
dictionary. Around each word that licences use, a block of about each template's
length is compressed with and without it, and the templates are ranked by the bytes
they save. The first whose wording is close enough, word by word, is what stands there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 3
CUE = r"licen[cs]|copyright|permission|redistribut|public domain|spdx|warrant"
DIFFERENT = 0.2
"""A match may differ from its template in this share of the template's words, but not in what tells licences apart."""
SAVED = 0.4
"""A template comes into question if it saves at least this share of what it saves on itself."""
TELLING = re.compile(
    r"\bgnu \w+|\b(?:mit(?: 0)?|apache|mozilla|bsd|isc|cc0)\b|\bnon ?commercial|\bno ?deriv|\bshare ?alike|\b(?:nc|nd|sa)\b"
    r"|\bendorse|\badvertising materials|\bidentifier \w+"
)
"""Names of licences and of their terms, in words parted by single spaces."""
VERSION = re.compile(r"\bv?(\d+(?: [1-9]\d*)?)\b(?: 0\b)*")

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_ADVERTISE = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
    "includes software developed by the organization."
)
_ENDORSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
_BSD_WARRANTY = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
_GNU = [
    ("GPL", "General Public", ("3.0", "2.0")),
    ("LGPL", "Lesser General Public", ("3.0", "2.1")),
    ("LGPL", "Library General Public", ("2.0",)),
    ("AGPL", "Affero General Public", ("3.0",)),
]
_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
# Public licence notices and texts, by SPDX identifier.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ),
    *(
        (f"{short}-{version}", notice.format(name, version))
        for short, name, versions in _GNU
        for version in versions
        for notice in (
            "This work is licensed under the GNU {} License, version {}.", "Licensed under the GNU {} License, version {}.", "Licensed under the GNU {} License v{}."
        )
    ),
    *(
        (
            f"{short}-{version}",
            f"This {'library' if short == 'LGPL' else 'program'} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.",
        )
        for short, name, versions in _GNU
        for version in versions
    ),
    *(
        (f"CC-{short}-{version}", notice)
        for short, name in _COMMONS
        for version, ported in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
        for notice in (f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {name} {version} {ported} License.")
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", f"{_BSD} {_ENDORSE} {_BSD_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_WARRANTY}"),
    ("BSD-4-Clause", f"{_BSD} {_ADVERTISE} {_ENDORSE} {_BSD_WARRANTY}"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    *((f"{short}-{version}", f"Licensed under the {short}v{version.removesuffix('.0')}.") for short, _, versions in _GNU for version in versions),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict(TEMPLATES)]

_WORD = re.compile(r"\w+")
_TAIL = re.compile(r"(?:[.-]\d+)*")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def _telling(text: str) -> tuple[set[str], set[str]]:
    """The names of licences and terms in a text, and the versions, without a final 0."""
    said = " ".join(_words(text))
    return {t.replace(" ", "") for t in TELLING.findall(said)}, set(VERSION.findall(said))


def _cues(text: str, words: list[re.Match]) -> list[tuple[str, int]]:
    """The cues in a text, folded, and the word each begins in."""
    found, w = [], 0
    for cue in re.finditer(CUE, text, re.IGNORECASE):
        while words[w].end() <= cue.start():
            w += 1
        found.append((cue.group().lower().replace("licenc", "licens"), w))
    return found


class _Template:
    """A template's words, where its cues stand, what tells it apart, and a compressor that has it as dictionary."""

    def __init__(self, text: str):
        self.words = _words(text)
        self.known = frozenset(self.words)
        self.terms, self.versions = _telling(text)
        self.different = int(DIFFERENT * len(self.words))
        self.cues: dict[str, list[int]] = {}
        for cue, at in _cues(text, list(_WORD.finditer(text))):
            self.cues.setdefault(cue, []).append(at)
        given = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        given.precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=given)
        self.least = SAVED * self.saving(zstandard.ZstdCompressor(level=LEVEL), text.lower().encode())

    def saving(self, plain: zstandard.ZstdCompressor, block: bytes) -> int:
        """Bytes by which a block is smaller when compressed with the template at hand."""
        return len(plain.compress(block)) - len(self.compressor.compress(block))

    def is_meant(self, said: str) -> bool:
        """Whether a text names the same licence, terms and version. Without a version, numbers only count clauses."""
        terms, versions = _telling(said)
        return terms == self.terms and (not self.versions or versions == self.versions)


@cache
def _prepared(templates: tuple[tuple[str, str], ...]) -> tuple[zstandard.ZstdCompressor, list[_Template]]:
    return zstandard.ZstdCompressor(level=LEVEL), [_Template(t) for _, t in templates]


def scan(text: str, templates: tuple[tuple[str, str], ...]) -> list[dict]:
    """All templates found in a text, in order, without overlaps."""
    plain, prepared = _prepared(templates)
    words = list(_WORD.finditer(text))
    lowered = [m.group().lower() for m in words]
    found, free = [], 0
    for cue, w in _cues(text, words):
        if w < free:
            continue
        ranked = []
        for n, t in enumerate(prepared):
            for at in t.cues.get(cue, ()):
                # The template's cue is laid on the text's.
                first, last = max(free, w - at), min(len(words), w - at + len(t.words))
                saved = t.saving(plain, text[words[first].start() : words[last - 1].end()].lower().encode())
                if saved > 0 and saved >= t.least:
                    ranked.append((-saved, n, at))
        for saved, n, at in sorted(ranked):
            match = _confirmed(prepared[n], at, w, free, text, words, lowered)
            if match:
                a, free, differences = match
                found.append({"license": templates[n][0], "start": words[a].start(), "end": words[free - 1].end(), "saved_bytes": -saved, "differences": differences})
                break
    return found


def _confirmed(t: _Template, at: int, w: int, free: int, text: str, words: list[re.Match], lowered: list[str]) -> tuple[int, int, int] | None:
    """First and last word and differences of a template whose word ``at`` is the text's word ``w``, if close enough."""
    # There is room for words put in or left out.
    first = max(free, w - at - t.different)
    near = lowered[first : w - at + len(t.words) + t.different]
    if len(t.known.difference(near)) > t.different:
        return None
    same = _aligned(near, t.words)
    if not same or same[2] > t.different or not first + same[0] <= w < first + same[1]:
        return None
    a, b = first + same[0], first + same[1]
    # A version may go on after the last word that matches.
    return (a, b, same[2]) if t.is_meant(text[words[a].start() : _TAIL.match(text, words[b - 1].end()).end()]) else None


def _aligned(near: list[str], wording: list[str]) -> tuple[int, int, int] | None:
    """The part of some words that matches a wording best, and how many words differ."""
    pairs = [m for m in SequenceMatcher(None, near, wording, autojunk=False).get_matching_blocks() if m.size]
    if not pairs:
        return None

    def differences(pairs: list) -> int:
        return max(pairs[-1].a + pairs[-1].size - pairs[0].a, len(wording)) - sum(m.size for m in pairs)

    # Single words far from the rest match by chance.
    while len(pairs) > 1 and (fewer := min(pairs[1:], pairs[:-1], key=differences)) and differences(fewer) < differences(pairs):
        pairs = fewer
    return pairs[0].a, pairs[-1].a + pairs[-1].size, differences(pairs)


_FOUND = pa.schema([("id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved_bytes", pa.int64()), ("differences", pa.int64())])


def _scanned(templates: tuple[tuple[str, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            rows = [{"id": i, **hit} for i, text in zip(ids, texts, strict=True) for hit in scan(text.as_py(), templates)]
            yield pa.RecordBatch.from_pylist(rows, _FOUND)

    return run


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List licence texts in documents, wherever they stand.

    Returns a row per finding: ``id_col``, ``license``, ``start`` and ``end`` (in code
    points), ``saved_bytes`` by the template, and ``differences`` in words. Texts that
    are null or have no word of a licence give none. Each template needs such a word.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike(f"(?i){CUE}"))
    found = rows.mapInArrow(_scanned(tuple(templates)), "id long, license string, start long, end long, saved_bytes long, differences long")
    return found.withColumnRenamed("id", id_col)
