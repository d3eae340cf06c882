"""Find licence notices by conditional compression.

Around every word that speaks of rights, a block is cut that is a little longer
than the template it is held against. It is compressed alone and with the
template as dictionary. Of the templates whose words stand in the block, up to the
last one, the one that saves most names the licence. Line breaks count as spaces,
so that notices wrapped over lines and those inside long lines are found alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents, slices

#: Words that make a place a candidate, in any case. Every template holds one.
CUES = (r"(?i)licen[sc]|copyright|copyleft|spdx|warrant|redistribut|permission (?:is hereby|to use)|public domain"
        r"|all rights|creative commons|\bcc[ -]by\b|gpl")

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
_BSD_2 = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
          "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
          "distribution. ")
_GNU = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation, either version {} of the License")

#: Names by SPDX licence id, as they follow "under the" and "terms of the".
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "BSL-1.0": ["Boost Software License 1.0"],
    "Apache-1.0": ["Apache License 1.0"], "Apache-1.1": ["Apache License 1.1", "Apache Software License 1.1"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2 License"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3 License"],
    "LGPL-2.0": ["GNU Library General Public License 2"], "LGPL-2.1": ["GNU Lesser General Public License 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3"], "AGPL-3.0": ["GNU Affero General Public License 3"],
    "MPL-1.1": ["Mozilla Public License 1.1"], "MPL-2.0": ["Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"], "EPL-2.0": ["Eclipse Public License 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0"], "Artistic-2.0": ["Artistic License 2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2"], "OFL-1.1": ["SIL Open Font License 1.1"],
}
#: Creative Commons licences: the short and the long name by SPDX id.
CREATIVE_COMMONS = {f"CC-{kind}-{version}": (f"CC {kind} {version}", f"Creative Commons {name} {version}")
                    for kind, name, versions in [
                        ("BY", "Attribution", ["3.0", "4.0"]), ("BY-SA", "Attribution-ShareAlike", ["3.0", "4.0"]),
                        ("BY-ND", "Attribution-NoDerivatives", ["4.0"]), ("BY-NC", "Attribution-NonCommercial", ["4.0"]),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", ["4.0"]),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", ["4.0"])]
                    for version in versions}

#: Wordings by SPDX licence id.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. THE SOFTWARE IS PROVIDED"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *[(spdx, _GNU.format(what, name, version)) for what in ("This program", "This library") for spdx, name, version in [
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]],
    ("LicenseRef-BSD", _BSD),  # all BSD licences begin so
    ("BSD-2-Clause", _BSD + _BSD_2 + "THIS SOFTWARE IS PROVIDED"),
    ("BSD-3-Clause", _BSD + _BSD_2 + "3. Neither the name of the copyright holder nor the names of its contributors may "
                                     "be used to endorse or promote products derived from this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Zero 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0"),
    ("LicenseRef-Proprietary", "Copyright. All rights reserved."),
    ("LicenseRef-Proprietary", "All rights reserved."),
    *[(spdx, f"{form} the {name}") for spdx, names in NAMES.items() for name in names for form in ("under", "terms of")],
    *[(f"{name}-{version}", f"under {the}{name} {version}") for the in ("", "the ") for name, version in [
        ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]],
    *[(spdx, name) for spdx, names in CREATIVE_COMMONS.items() for name in names],
    *[(spdx, f"SPDX-License-Identifier: {spdx}{end}")
      for spdx in [*NAMES, *CREATIVE_COMMONS, "CC0-1.0", "0BSD", "Unlicense"]
      for end in (["", "-only", "-or-later"] if "GPL" in spdx else [""])],
]
#: This share of a template's words must stand in the text. Numbers and the words
#: that tell licences apart must all agree.
MIN_SHARE = 0.85
TELLING = frozenset("mit isc zlib boost apache bsd gnu gpl lgpl agpl lesser library affero mozilla eclipse artistic sil cc by "
                    "nc nd sa attribution noncommercial noderivatives noderivs sharealike not no".split())
#: Numbers and words; "v2", "version 2" and "2.0" are all read as 2.
_WORD = re.compile(r"\d+(?:\.\d+)*|(?:(?!v\.?\s?\d)[^\W\d_])+", re.IGNORECASE)


def _words(text: str) -> list[tuple[str, int, int]]:
    """Words as they are compared, with their start and end."""
    found = ((m[0].lower().replace("licenc", "licens"), *m.span()) for m in _WORD.finditer(text))
    return [(re.sub(r"(?<=\d)(\.0+)+$", "", w), start, end) for w, start, end in found if w != "version"]


class Templates:
    """Templates with their words and a compressor that knows each."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.plain = zstandard.ZstdCompressor(level=9, write_content_size=False)
        # The compressor doesn't look up what starts in a dictionary's last eight bytes.
        self.known = [(name, [w for w, _, _ in _words(text)], zstandard.ZstdCompressor(
            level=9, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
                text.encode() + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT))) for name, text in templates]
        self.at: dict[str, list[tuple[int, int]]] = {}
        for i, (_, wording, _) in enumerate(self.known):
            for j, word in enumerate(wording):
                self.at.setdefault(word, []).append((i, j))
        #: Characters on each side of a cue that hold any template, however it is spaced.
        self.reach = 2 * max((len(text) for _, text in templates), default=0)

    def notices(self, text: str) -> Iterator[tuple[int, int, str, int, list[str], list[str]]]:
        """(start, end, licence, bytes saved, words missing, words added) of each
        notice in order; notices don't overlap."""
        done = 0
        for cue in re.finditer(CUES, text):
            if cue.start() < done:
                continue
            low = max(done, cue.start() - self.reach)
            block = text[low:cue.end() + self.reach]
            found = self._match(block, cue.start() - low)
            if found:
                start, end, *rest = found
                done = low + end
                yield low + start, done, *rest

    def _match(self, text: str, cue: int) -> tuple[int, int, str, int, list[str], list[str]] | None:
        """The confirmed template around the cue that saves most; the first one wins a tie."""
        words = _words(text)
        here = next((k for k, (_, _, end) in enumerate(words) if end > cue), None)
        best = None
        for i, j in self.at.get(words[here][0], []) if here is not None else []:
            name, wording, compressor = self.known[i]
            slack = int(len(wording) * (1 - MIN_SHARE))
            first = max(0, here - j - slack)
            near = words[first:here - j + len(wording) + slack]
            plain = [w for w, _, _ in near]
            if len(set(wording) & set(plain)) < MIN_SHARE * len(set(wording)) - 1:
                continue
            same = [m for m in SequenceMatcher(None, wording, plain, autojunk=False).get_matching_blocks() if m.size]
            if sum(m.size for m in same) < MIN_SHARE * len(wording):
                continue
            shared = {k for m in same for k in range(m.a, m.a + m.size)}
            taken = {k for m in same for k in range(m.b, m.b + m.size)}
            missing = [w for k, w in enumerate(wording) if k not in shared]
            added = [plain[k] for k in range(min(taken), max(taken)) if k not in taken]
            start, end = near[min(taken)][1], near[max(taken)][2]
            if (any(w in TELLING or w[0].isdigit() for w in missing + added)
                    or not start <= max(cue, words[here][1]) < end
                    or re.match(r"-\w", text[end:end + 2])):  # the name goes on
                continue
            data = text[near[0][1]:near[-1][2]].encode("utf-8", "replace")
            saved = len(self.plain.compress(data)) - len(compressor.compress(data))
            # A name of a few bytes is too short to shrink.
            if saved >= 0 and (best is None or (saved, -i) > best[0]):
                best = (saved, -i), (start, end, name, saved, missing, added)
        return best and best[1]


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per notice: doc_id, the line it starts in, license, saved bytes,
    missing and added words, and its own text. Documents without one have no row."""
    names = ["doc_id", "line", "license", "saved", "missing", "added", "block"]
    schema = pa.schema([("line", pa.int32()), ("license", pa.string()), ("saved", pa.int32()),
                        ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string())), ("block", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in slices(batches):
            owners, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                line, at = 1, 0
                for start, end, *found in known.notices(text):
                    line, at = line + text.count("\n", at, start), start
                    owners.append(i)
                    rows.append((line, *found, text[start:end]))
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owners, pa.int64())),
                *(pa.array(c, f.type) for c, f in zip(columns, schema))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where(F.col("text").rlike(CUES)).select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, line int, license string, saved int, missing array<string>, added array<string>, block string")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(documents(spark, base))
