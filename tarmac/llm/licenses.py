"""Which licence families a document's paragraphs declare.

A sparse logistic regression over words and word pairs, trained here on common
licence notices against ordinary paragraphs, names the family of a paragraph. It has
a class for everything else, and a calibrated probability below which a paragraph
counts as unknown. A prediction stands only if the paragraph also holds most of what
tells the family from others in one of its names or notices; words that all licences
share, such as "released under the", do not count there.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.readers import read_table

#: Common notices by licence family (SPDX names without version where one fits all).
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistribution and use in source and binary forms, with or without modification",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}
#: Full names of each family's licences, and short ones that only count after words such as "under".
NAMES = {
    "Apache-2.0": (["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License"],
                   ["Apache-2.0", "Apache 2.0"]),
    "MIT": (["MIT License", "MIT Licence", "MIT/X11 License", "Expat License"], ["MIT"]),
    "BSD": (["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "3-Clause BSD License", "BSD-style license"],
            ["BSD", "BSD-3-Clause", "BSD-2-Clause"]),
    "GPL": (["GNU General Public License", "GNU General Public License v3.0", "GNU General Public License v2.0",
             "GNU GPL", "GPL license"], ["GPL", "GPLv3", "GPLv2", "GPL-3.0", "GPL-2.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Lesser General Public License v2.1", "GNU LGPL"],
             ["LGPL", "LGPLv3", "LGPL-2.1"]),
    "AGPL": (["GNU Affero General Public License", "GNU Affero General Public License v3.0", "GNU AGPL"],
             ["AGPL", "AGPLv3", "AGPL-3.0"]),
    "MPL-2.0": (["Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
                ["MPL-2.0", "MPL 2.0"]),
} | {
    f"CC-{short}": ([f"CC {short}", f"CC {short} 4.0", f"CC {short} 3.0", f"Creative Commons {long}",
                     f"Creative Commons {long} 4.0 International License", f"Creative Commons {long} 3.0 License"],
                    [f"CC-{short}", f"CC-{short}-4.0"])
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
}
DECLARING = [
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Distributed under the {}.",
    "This work is licensed under a {}.", "This project is licensed under the terms of the {}.", "Available under {}.",
    "The source code is published under the {}.", "License: {}", "SPDX-License-Identifier: {}", "{}",
]
#: Sentences that speak of a licence without declaring it.
MENTIONING = [
    "The {} is one of many licenses.", "Many projects prefer the {} to others.", "What does the {} allow?",
    "A short history of the {} and its authors.", "She compared the {} with other licenses.",
]
#: Sentences that deny a licence, and words that turn a declaration into a denial.
DENYING = ["It does not use the {}.", "You cannot use it under the terms of the {}.", "These files are under no {}, nor is the source."]
DENIALS = ["not", "never", "no longer", "isn't", "aren't", "wasn't", "cannot be"]
DENIES = frozenset("not no never nor cannot isn wasn aren".split())
#: Words of which a declaration holds at least one, unless it is little more than the licence's name.
DECLARES = frozenset(
    "under licensed released distributed governed subject permitted granted redistribute redistribution required "
    "spdx-license-identifier".split())
UNKNOWN = "unknown"
WORD = re.compile(r"[a-z][a-z-]*|[0-9]+(?:\.[0-9]+)*")


def _grams(text: str) -> frozenset:
    words = WORD.findall(text.lower())
    return frozenset(words) | frozenset(zip(words, words[1:]))


def _varied(notice: str, rng: random.Random) -> str:
    """The notice with a few words lost and others around it."""
    words = [w for w in notice.split() if rng.random() > 0.08]
    return " ".join(["see"] * rng.randint(0, 2) + words + ["copyright", "2020"][:rng.randint(0, 2)])


def _declaring(family: str, rng: random.Random) -> str:
    full, short = NAMES[family]
    return rng.choice(DECLARING[:-1]).format(rng.choice(short)) if rng.random() < 0.3 else (
        rng.choice(DECLARING).format(rng.choice(full)))


def _denied(declaration: str, rng: random.Random) -> str:
    """The declaration with a word that denies it among its first ones."""
    words = declaration.split()
    words.insert(rng.randint(0, 2), rng.choice(DENIALS))
    return " ".join(words)


class LicenseModel:
    """The trained weights, their vocabulary and the calibrated threshold."""

    def __init__(self, ordinary: list[str], copies: int = 40, steps: int = 800, seed: int = 11):
        rng = random.Random(seed)
        self.families = [UNKNOWN, *NAMES]
        self.notices = {family: [_grams(n) for n in [
            *NOTICES.get(family, []), *full, *(f"{before} {name}" for name in short for before in (
                "under", "under the", "license", "SPDX-License-Identifier"))]] for family, (full, short) in NAMES.items()}
        wordings = frozenset().union(*(_grams(d.format("")) for d in DECLARING + MENTIONING + DENYING + DENIALS))
        vocabulary = sorted(wordings.union(*(g for of in self.notices.values() for g in of)), key=str)
        # What most families' notices hold tells nothing about the family.
        inside = [frozenset().union(*of) | wordings for of in self.notices.values()]
        self.telling = {g: float(np.log(len(inside) / sum(g in of for of in inside))) for g in vocabulary}
        self.longest = max(len(WORD.findall(n)) for of in NOTICES.values() for n in of)
        self.column = {gram: i for i, gram in enumerate(vocabulary)}
        # Parts of notices that name no licence belong to the unknown class.
        fragments = [" ".join(rng.sample(n.split(), 3)) for of in NOTICES.values() for n in of for _ in range(copies // 4)]
        mentions = [rng.choice(wording).format(rng.choice(full + short)) for full, short in NAMES.values()
                    for wording, times in ((MENTIONING, copies), (DENYING, copies)) for _ in range(times)]
        declared = [(_declaring(family, rng), i) for i, family in enumerate(NAMES, 1) for _ in range(6 * copies)]
        short = [n for of in NOTICES.values() for n in of if "under" in n and len(n.split()) < 15]
        denied = [_denied(text, rng) for text in [text for text, _ in declared] + short * copies if "under" in text]
        examples = [(t, 0) for t in ordinary + fragments + mentions + denied] + declared + [
            (_varied(n, rng), self.families.index(family)) for family, of in NOTICES.items() for n in of for _ in range(copies)]
        rng.shuffle(examples)
        x = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
        for row, (text, _) in zip(x, examples):
            row[self._columns(text)] = 1
        x[:, -1] = 1
        y = np.eye(len(self.families), dtype=np.float32)[[label for _, label in examples]]
        held = len(examples) // 5
        self.weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
        for _ in range(steps):
            slope = x[held:].T @ (_softmax(x[held:] @ self.weights) - y[held:]) / len(x[held:])
            # The L1 step keeps weights of no use at zero.
            moved = self.weights - 2.0 * slope
            self.weights = np.sign(moved) * np.maximum(np.abs(moved) - 2e-4, 0)
        # Calibrated so that held-out ordinary paragraphs stay unknown.
        wrong = _softmax(x[:held] @ self.weights)[y[:held, 0] == 1][:, 1:]
        self.threshold = float(np.clip(np.quantile(wrong.max(axis=1), 0.99) if len(wrong) else 0.5, 0.5, 0.9))

    def _columns(self, text: str) -> list[int]:
        return [self.column[g] for g in _grams(text) if g in self.column]

    def classify(self, paragraph: str, least_match: float = 0.8) -> tuple[str, float]:
        """Family and probability; ``unknown`` where either check fails."""
        columns = self._columns(paragraph)
        if len(columns) < 3:
            return UNKNOWN, 0.0
        chance = _softmax(self.weights[columns].sum(axis=0) + self.weights[-1])
        best = int(np.argmax(chance))
        if best == 0 or chance[best] < self.threshold:
            return UNKNOWN, float(chance[best])
        found = _grams(paragraph)
        weigh = lambda grams: sum(self.telling[g] for g in grams)
        match, notice = max(((weigh(found & n) / weigh(n), n) for n in self.notices[self.families[best]]), key=lambda x: x[0])
        others = sum(isinstance(g, str) for g in found - notice)
        declared = match >= least_match and (others <= 2 or not DECLARES.isdisjoint(found))
        return (self.families[best] if declared else UNKNOWN), float(chance[best])

    def speaks_of_licenses(self, line: str) -> bool:
        """Whether the line could be a part of a notice."""
        return any(g in self.column for g in _grams(line))


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def notices_in(text: str | None, model: LicenseModel) -> list[tuple[str, float]]:
    """Every notice in ``text``, from first to last.

    A notice is a line, or several lines of one paragraph, as notices are often
    wrapped. Lines are joined until they are a notice, or hold as many words as the
    longest one before the last of them. An empty line ends a paragraph.
    """
    lines = (text or "").split("\n")
    alone = [model.classify(line) for line in lines]
    found, at = [], 0
    while at < len(lines):
        verdict, end = alone[at], at + 1
        words = len(WORD.findall(lines[at].lower()))
        while (verdict[0] == UNKNOWN and end < len(lines) and alone[end][0] == UNKNOWN and words < model.longest
               and model.speaks_of_licenses(lines[end - 1]) and model.speaks_of_licenses(lines[end])):
            words += len(WORD.findall(lines[end].lower()))
            end += 1
            verdict = model.classify(" ".join(lines[at:end]))
        if verdict[0] == UNKNOWN:
            at += 1
            continue
        # A sentence that began on the line before may deny what follows.
        begun = re.split(r"[.!?:;]", lines[at - 1])[-1] if at else ""
        if DENIES.isdisjoint(WORD.findall(begun.lower())) or model.classify(" ".join([begun, *lines[at:end]]))[0] != UNKNOWN:
            found.append(verdict)
        at = end
    return found


def learn(docs: DataFrame, sample_docs: int = 400, most_lines: int = 2000, seed: int = 5) -> LicenseModel:
    """Train against up to ``most_lines`` ordinary lines of about ``sample_docs``
    documents drawn by a seeded hash; lines that speak of licences are left out."""
    rate = sample_docs / max(docs.count(), 1)
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    lines = docs.where(F.col("text").isNotNull() & (draw < rate)).select(F.explode(F.split("text", "\n")).alias("line"))
    ordinary = lines.where(~F.lower("line").contains("licen")).orderBy(F.xxhash64("line"), "line").limit(most_lines)
    return LicenseModel([r["line"] for r in ordinary.collect()])


def scan(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id, licenses, n_notices, probability`` for every whole text: the
    families it declares (sorted, comma-joined, empty if none), how many
    lines declare one, and the least certain of them (null if none)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("licenses string, n_notices long, probability double")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = notices_in(text, shared.value)
            out.append((",".join(sorted({f for f, _ in found})), len(found), min((p for _, p in found), default=None)))
        return pd.DataFrame(out, columns=["licenses", "n_notices", "probability"])

    return docs.select("doc_id", find("text").alias("x")).select("doc_id", "x.*")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan(docs, learn(docs))
