"""Which licence applies to each file of many source trees.

A file states its own licence in a line, a paragraph, a comment or as its whole text; other files inherit that of the nearest
directory above them that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.llm.staging import staged
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

# The paragraph that names the licence in the headers of the GNU licences, and those that follow it.
_GNU = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
    "Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of the "
    "GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."
)


def _gnu_headers(work: str, name: str, version: str) -> list[str]:
    return [text.format(work=work, name=name, version=version) for text in (_GNU, _GNU + _GNU_REST)]


# The usual notices, headers and opening words of common licences, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": _gnu_headers("program", "Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": ["This work is released under the BSD 2-Clause License.", "Use of this source code is governed by the simplified BSD license."],
    "BSD-3-Clause": [
        "This work is released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        *_gnu_headers("program", "General Public License", "2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        *_gnu_headers("program", "General Public License", "3"),
    ],
    "LGPL-2.1": _gnu_headers("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        *_gnu_headers("library", "Lesser General Public License", "3"),
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}


def _with_full_texts(notices: dict[str, list[str]]) -> dict[str, list[str]]:
    """``notices`` and the full texts of licences, which lie beside this module."""
    found = {name: list(of) for name, of in notices.items()}
    for file in resources(__package__).joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return found


TEMPLATES = _with_full_texts(NOTICES)

LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)[^/]*$"

_TERM = re.compile(r"[a-z]+|[0-9]+")
# A comment of several lines: enclosed, or with a mark before each line.
_COMMENT = re.compile(r"/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|(?:^[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n|\Z)){2,}", re.DOTALL | re.MULTILINE)


def license_scan(
    files: DataFrame, path_col: str = "path", text_col: str = "text", similarity: float = 0.75,
    templates: dict[str, list[str]] = TEMPLATES,
) -> DataFrame:
    """The licence of every file.

    Returns one row per input row: ``path``, ``own_license`` and ``similarity`` (the template closest to any
    line, paragraph or comment of the file, or to its whole text, if its TF-IDF cosine is at least ``similarity``; else null),
    ``license`` (the file's own, else the inherited one, else null) and ``inherited_from`` (the directory it
    comes from; the empty string is the root). Term weights use the frequency of template terms in all files; a
    term that no template has weighs as much as the rarest. Of equally close templates the first by name wins.

    A directory's licence is that of its licence file; among several, of the closest to a template, then of the
    first by name. Paths are separated by ``/``. A null path inherits nothing; a null text states nothing.
    """
    path = F.col(path_col).cast("string")
    rows = files.select(path.alias("path"), F.col(text_col).cast("string").alias("text"))
    spark = files.sparkSession
    terms = sorted({t for notices in templates.values() for n in notices for t in _TERM.findall(n.lower())})
    counts = rows.mapInArrow(partial(_frequencies, terms=terms), "term string, files long").groupBy("term").agg(F.sum("files").alias("files"))
    counts = {r.term: r.files for r in counts.collect()}  # template terms only
    n_files = counts.pop("", 0)
    weights = {t: float(np.log((n_files + 1) / (counts.get(t, 0) + 1)) + 1) for t in terms}
    scorer = spark.sparkContext.broadcast((templates, weights, float(np.log(n_files + 1) + 1), similarity))
    stated = staged(
        rows.mapInArrow(partial(_scores, scorer=scorer), "path string, own_license string, similarity double"), "stated"
    )

    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).otherwise("")
    stated = stated.withColumn("folder", F.when(F.col("path").isNotNull(), folder))
    licensed = stated.where(F.col("own_license").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("folder").agg(
        F.min(F.struct((-F.col("similarity")).alias("distance"), "path", "own_license")).alias("best")
    ).select(F.col("folder").alias("above"), F.col("best.own_license").alias("license"))
    # Folders, not files, meet the licensed folders: each with itself and every folder above it.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = stated.select("folder").where("folder is not null").distinct()
    folders = folders.withColumn("above", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))))
    inherited = folders.join(licensed, "above").groupBy("folder").agg(
        F.max_by(F.struct("license", "above"), F.length("above")).alias("from")
    )
    own = F.col("own_license").isNotNull()
    return stated.join(inherited, "folder", "left").select(
        "path", "own_license", "similarity", F.coalesce("own_license", "from.license").alias("license"),
        F.when(~own, F.col("from.above")).alias("inherited_from"),
    )


def _frequencies(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each term; the empty term counts all texts."""
    known, counts = frozenset(terms), Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(known.intersection(_TERM.findall((text.as_py() or "").lower())))
        counts[""] += len(batch)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "files"])


class _Templates:
    """Sparse TF-IDF vectors of the templates, by term."""

    def __init__(self, templates: dict[str, list[str]], weights: dict[str, float], unseen: float, least: float) -> None:
        self.weights, self.unseen, self.least = weights, unseen, least
        self.names = [name for name in sorted(templates) for _ in templates[name]]
        vectors = [self.vector(_TERM.findall(n.lower())) for name in sorted(templates) for n in templates[name]]
        self.by_term: dict[str, list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            norm = sum(w * w for w in vector.values()) ** 0.5
            for term, w in vector.items():
                self.by_term.setdefault(term, []).append((i, w / norm))

    def vector(self, terms: list[str]) -> dict[str, float]:
        return {t: n * self.weights.get(t, self.unseen) for t, n in Counter(terms).items()}

    def closest(self, terms: list[str]) -> tuple[float, str]:
        """The cosine and name of the closest template; zero if none can reach ``least``."""
        vector, found = self.vector(terms), Counter()
        total = sum(w * w for w in vector.values())
        # No cosine exceeds the share of the vector's length that lies in terms of templates.
        known = {t: w for t, w in vector.items() if t in self.by_term}
        if not known or sum(w * w for w in known.values()) < (self.least - 1e-9) ** 2 * total:
            return 0.0, ""
        for term, w in known.items():
            for i, of in self.by_term[term]:
                found[i] += w * of
        best = max(found, key=lambda i: (round(found[i], 12), -i))
        return found[best] / total**0.5, self.names[best]


def _passages(text: str) -> Iterator[list[str]]:
    """The terms of a text as a whole, and of its lines, paragraphs and comments."""
    lines = [_TERM.findall(line) for line in text.lower().split("\n")]
    yield [t for line in lines for t in line]
    if len(lines) == 1:
        return
    yield from filter(None, lines)
    paragraph: list[list[str]] = []
    for line in [*lines, []]:
        if line:
            paragraph.append(line)
            continue
        if len(paragraph) > 1:
            yield [t for part in paragraph for t in part]
        paragraph = []
    for comment in _COMMENT.finditer(text):
        yield _TERM.findall(comment[0].lower())


def _scores(batches: Iterator[pa.RecordBatch], scorer: Broadcast) -> Iterator[pa.RecordBatch]:
    templates = _Templates(*scorer.value)
    for batch in batches:
        names, scores = [], []
        for text in batch.column("text"):
            score, name = max((templates.closest(p) for p in _passages(text.as_py() or "")), key=lambda x: x[0])
            names.append(name if name and score >= templates.least else None)
            scores.append(score if name and score >= templates.least else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["path", "own_license", "similarity"]
        )
