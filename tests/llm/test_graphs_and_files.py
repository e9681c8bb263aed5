"""Components, embedding groups, licence inheritance and the pipeline."""

from __future__ import annotations

import os
import textwrap

import numpy as np

import corpus_pipeline
from reefcat.llm.components import connected_components
from reefcat.llm.embeddings import near_duplicate_vectors
from reefcat.llm.licenses import TEMPLATES, license_scan


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, None)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    unit = [v for base in rng.normal(size=(30, 24)) for v in base + rng.normal(size=(int(rng.integers(1, 40)), 24)) * 0.08]
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(unit)]
    n = len(rows)
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 5, rows[0][1], None), (n + 6, rows[1][1], rows[1][2]), rows[2]]
    got = {r.id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in [*rows[:n], rows[n + 6]]}
    near = {i: {j for j, (w, other) in sound.items() if other == label and v @ w >= 0.98 and i != j} for i, (v, label) in sound.items()}
    for i in got:
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert (got[i].n_links, got[i].component_id) == (len(near.get(i, ())), min(reached)), i


def test_tight_groups_of_vectors_find_each_other(spark):
    rng = np.random.default_rng(4)
    axes, noise = np.eye(24), rng.normal(size=(80, 22)) * 0.005
    angle = np.repeat([0.0, 0.16], 40)[:, None]
    unit = np.cos(angle) * axes[0] + np.sin(angle) * axes[1] + np.hstack([np.zeros((80, 2)), noise])
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*unit, *[unit[0]] * 300])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    assert links.min() > 40
    assert {r.id: (r.n_links, r.component_id) for r in got} == {i: (n, 0) for i, n in enumerate(links)}


def test_licences_come_from_the_nearest_folder(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING", "GNU General Public License\nVersion 3, 29 June 2007\n..."),
        ("a/b/c/y.py", ""), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("ab/y.py", None), (None, "Licensed under CC BY 4.0."),
    ]
    got = {r.path: (r.own_license, r.license, r.inherited_from) for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", "MIT", None), "a/x.py": (None, "MIT", ""), "a/b/COPYING": ("GPL-3.0", "GPL-3.0", None), "a/b/c/y.py": (None, "GPL-3.0", "a/b"),
        "a/b/z.py": ("Apache-2.0", "Apache-2.0", None), "ab/y.py": (None, "MIT", ""), None: ("CC-BY-4.0", "CC-BY-4.0", None),
    }


def test_licence_texts_and_wrapped_headers(spark):
    # Holders, years and code are made up.
    texts = {name: TEMPLATES[name][-1] for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "Apache-2.0", "MPL-2.0")}
    rows = [(f"{name}/LICENSE", "Copyright (c) 2019, Ann Reef and Bo Tide\n\n" + textwrap.fill(text, 72)) for name, text in texts.items()]
    code = "\n\ndef depth(pressure):\n    return pressure * 10.06 - salinity_offset\n" * 20
    for name, work, of, version in [
        ("GPL-2.0", "program", "General", 2), ("GPL-3.0", "program", "General", 3), ("LGPL-3.0", "library", "Lesser General", 3), ("AGPL-3.0", "program", "Affero General", 3)
    ]:
        first = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {of} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        rows.append((f"{name}/hash.py", "# reefdepth\n#\n" + textwrap.fill(first, 70, initial_indent="# ", subsequent_indent="# ") + code))
    rows.append(("MIT/star.c", "/*\n * Copyright 2020 Ann Reef\n *\n" + "\n".join(f" * {x}" for x in textwrap.wrap(texts["MIT"], 70)) + "\n */" + code))
    rows += [(f"BSD-3-Clause/{i}/LICENSE.txt", "Copyright 2021 Bo Tide\n\n" + texts["BSD-3-Clause"]) for i in range(2)]
    files = rows + [(f"none/{i}", f"depth log {i} of the northern reef\nno corals seen") for i in range(500)]
    got = {r.path: r.own_license for r in license_scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: got[p] for p, _ in rows} == {p: p.split("/")[0] for p, _ in rows}
    assert all(got[f"none/{i}"] is None for i in range(500))


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    odd = spark.createDataFrame([(None, None, "en", "s", 0), (-1, "", None, None, None)], docs.schema)
    kept, columns = docs.unionByName(odd), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept.count(), stage(spark, kept, location)
        assert 0.75 * before <= kept.count() <= before, name
        if name != "encoding":
            assert kept.columns == columns
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, location).count() == 0
