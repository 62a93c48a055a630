"""Licence notices in documents, on one line or wrapped over several.

Every paragraph of every text is judged in overlapping windows of words:
logistic regressions over word n-grams, one for each licence family, say which
families a window may name.  A prediction counts only above a level that
ordinary windows rarely reach, and only if the words there match the wording of
one of the family's notices.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.linear import fit_logistic, sigmoid
from fraudlens.sources.tables import read_table


def _gnu(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version")


#: Licence families with the wording of their usual notices, long and short.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": ("Released under the MIT License", "SPDX-License-Identifier: MIT", "MIT licensed", "licensed under MIT",
            "The MIT License", "licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "ISC": ("Released under the ISC License", "SPDX-License-Identifier: ISC", "ISC licensed", "The ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
                   "Apache 2.0 licensed", "licensed under Apache-2.0", "Apache License 2.0"),
    "AGPL-3.0": (_gnu("Affero General", "3"), "GNU Affero General Public License, version 3",
                 "SPDX-License-Identifier: AGPL-3.0", "AGPL-3.0", "under AGPLv3", "under the AGPLv3"),
    "LGPL-3.0": (_gnu("Lesser General", "3"), "GNU Lesser General Public License, version 3",
                 "SPDX-License-Identifier: LGPL-3.0", "LGPL-3.0", "under LGPLv3", "under the LGPLv3"),
    "LGPL-2.1": (_gnu("Lesser General", "2.1"), "GNU Lesser General Public License, version 2.1",
                 "SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
    "GPL-3.0": (_gnu("General", "3"), "GNU General Public License, version 3",
                "SPDX-License-Identifier: GPL-3.0", "GPL-3.0", "under GPLv3", "under the GPLv3"),
    "GPL-2.0": (_gnu("General", "2"), "GNU General Public License, version 2",
                "SPDX-License-Identifier: GPL-2.0", "GPL-2.0", "under GPLv2", "under the GPLv2"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License", "under the BSD 3-Clause License", "under the BSD 2-Clause License",
            "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause", "BSD licensed"),
    "MPL-2.0": ("This file is subject to the terms of the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "SPDX-License-Identifier: MPL-2.0", "MPL-2.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0",
                     "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "CC-BY-4.0",
                  "Licensed under a Creative Commons Attribution 4.0 International License"),
    "all-rights-reserved": ("All rights reserved",
                            "Copyright. All rights reserved. No part may be reproduced without permission"),
}
FAMILIES = tuple(NOTICES)
SAMPLE_DOCUMENTS = 400
#: Ordinary windows that the classifier is fitted and calibrated on.
SAMPLE_WINDOWS = 3_000
VARIANTS = 24
#: Words in a window, and from one window to the next; the longest notice fits into one wherever it starts.
WINDOW, STEP = 72, 16
#: The least share of a notice's distinct words; notices of up to eight words must be complete.
LEAST_COVERAGE = 0.8
_SHORT = 8
#: Characters of a long text that are searched at once, and those that two such slices share.
_SLICE, _SHARED = 1_000_000, 4_000
_WORD = re.compile(r"[a-z0-9]+|\n[^a-z0-9\n]*(?=\n)")


def _lower(text: str) -> str:
    """The text with A to Z in lower case, so that all characters keep their places."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def notice_words(text: str) -> list[str]:
    """Lower-case words; a line without any counts as one that starts with a line break."""
    return _WORD.findall(_lower(text))


#: Per family, each notice's length in words, its distinct words and the numbers among them.
_TEMPLATES = [[(len(own), frozenset(own), frozenset(w for w in own if w[0].isdigit())) for own in map(notice_words, notices)]
              for notices in NOTICES.values()]
_VOCABULARY = {w: k for k, w in enumerate(sorted({w for n in _TEMPLATES for _, own, _ in n for w in own}), 1)}


def _pair_places() -> np.ndarray:
    """For each two known words the place of their pair among the features, or 0 if no notice holds it."""
    pairs = sorted({(_VOCABULARY[a], _VOCABULARY[b]) for notices in NOTICES.values() for n in notices
                    for a, b in pairwise(notice_words(n))})
    places = np.zeros((len(_VOCABULARY) + 1, len(_VOCABULARY) + 1), dtype=np.int32)
    places[tuple(np.array(pairs).T)] = np.arange(len(pairs)) + len(_VOCABULARY) + 1
    return places


_PAIRS = _pair_places()
_FEATURES = int(_PAIRS.max()) + 1


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per word the feature of the word itself and that of the pair it starts; 0 stands for none."""
    known = np.fromiter(map(_VOCABULARY.get, words, repeat(0)), dtype=np.int32, count=len(words))
    return known, _PAIRS[known, np.append(known[1:], 0)]


@dataclass(frozen=True)
class LicenseModel:
    """A column of feature weights and an intercept for each family, and the least probability of a finding."""

    weights: np.ndarray
    intercepts: np.ndarray
    least_probability: float


def _features(texts: list[str]) -> np.ndarray:
    x = np.zeros((len(texts), _FEATURES), dtype=np.float32)
    for row, text in zip(x, texts):
        for places in _grams(notice_words(text)):
            np.add.at(row, places, 1)
    x[:, 0] = 0
    return x


def best_match(words: list[str], family: int) -> tuple[int, float, int, int] | None:
    """``(notice's words held, coverage, start, end)`` of the run of words that matches one of a family's notices best, if any does.

    A run may be a quarter longer than the notice.  It must hold the notice's
    numbers, so that other versions of a licence are not taken for it, and no
    empty line.
    """
    best = None
    for length, own, numbers in _TEMPLATES[family]:
        least = 1.0 if length <= _SHORT else LEAST_COVERAGE
        if len(own.intersection(words)) < least * len(own):
            continue
        for start in [k for k, w in enumerate(words) if w in own]:
            held, end = set(), start
            for k, word in enumerate(words[start:start + length + length // 4], start + 1):
                if word[0] == "\n":
                    break
                if word in own and word not in held:
                    held.add(word)
                    end = k
            found = (len(held), len(held) / len(own), -start, end)
            if found[1] >= least and numbers <= held and (best is None or found > best):
                best = found
    return best and (*best[:2], -best[2], best[3])


def license_samples(documents: DataFrame, n_documents: int = SAMPLE_DOCUMENTS, seed: int = 5) -> tuple[list[str], list[set[int]]]:
    """Texts and their families: notices among other words with a few of their own lost, and ordinary windows.

    Ordinary windows come from the documents whose ids have the lowest hashes,
    at most ``SAMPLE_WINDOWS`` of them, so they are the same on every run.
    Windows that match a notice are left out.  Notices that lost half of their
    words are ordinary too; some texts hold notices of two families.
    """
    rng = random.Random(seed)
    chosen = (documents.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents))
    cut = F.pandas_udf(lambda texts: pd.Series([_ordinary_windows(t or "") for t in texts], dtype=object), "array<string>")
    windows = (documents.join(F.broadcast(chosen), "doc_id").select(F.explode(cut("text")).alias("window")).distinct()
               .orderBy(F.xxhash64("window"), "window").limit(SAMPLE_WINDOWS))
    ordinary = [r["window"] for r in windows.collect()]
    filler = [w for text in ordinary[:50] for w in text.split()] or ["word"]
    texts, families = list(ordinary), [set() for _ in ordinary]
    every = [(family, notice) for family, notices in enumerate(NOTICES.values()) for notice in notices]
    for family, notice in every:
        own = notice_words(notice)
        for k in range(VARIANTS):
            torn = k % 3 == 2
            kept = rng.sample(range(len(own)), len(own) // 2) if torn else [
                j for j in range(len(own)) if len(own) <= _SHORT or rng.random() > 0.05]
            other, second = rng.choice(every) if k % 3 == 1 else (family, "")
            around = rng.choices(filler, k=rng.choice((0, 5, 20, max(0, WINDOW - len(own)))))
            at = rng.randint(0, len(around))
            texts.append(" ".join([*around[:at], *[own[j] for j in sorted(kept)], *notice_words(second), *around[at:]]))
            families.append(set() if torn else {family, other})
    return texts, families


def _ordinary_windows(text: str) -> list[str]:
    words = notice_words(text)
    windows = [words[k:k + WINDOW] for k in range(0, len(words), WINDOW)]
    return [" ".join(w) for w in windows if all(best_match(w, f) is None for f in range(len(FAMILIES)))]


def train_license_model(samples: tuple[list[str], list[set[int]]]) -> LicenseModel:
    """Fit one classifier a family on ``(texts, families)``; every fifth ordinary text sets the least probability."""
    x = _features(samples[0])
    named = np.array([[f in families for f in range(len(FAMILIES))] for families in samples[1]], dtype=float)
    calibrating = ~named.any(axis=1) & (np.arange(len(x)) % 5 == 0)
    fitted = np.stack([fit_logistic(x[~calibrating], y, 0.05, steps=12) for y in named[~calibrating].T], axis=1)
    model = LicenseModel(fitted[:-1].astype(np.float32), fitted[-1], 0.5)
    chance = sigmoid(x[calibrating] @ fitted[:-1] + fitted[-1]).max(axis=1)
    return LicenseModel(model.weights, model.intercepts, max(0.5, float(np.quantile(chance, 0.999))) if len(chance) else 0.5)


def _predicted(text: str, model: LicenseModel) -> Iterator[tuple[int, float, float, int, int, int]]:
    """``(words held, probability, coverage, start, end, family)`` of every confirmed prediction, places in characters."""
    words = notice_words(text)
    own, pairs = _grams(words)
    if not pairs.any():
        return
    total = np.zeros((len(words) + 1, len(FAMILIES)))
    np.cumsum(model.weights[own] + model.weights[pairs], axis=0, out=total[1:])
    starts = np.arange(0, len(words), STEP)
    chance = sigmoid(total[np.minimum(starts + WINDOW, len(words))] - total[starts] + model.intercepts)
    spans: list[tuple[int, int]] = []
    for k, family in np.argwhere(chance >= model.least_probability).tolist():
        left = [(k * STEP, min(k * STEP + WINDOW, len(words)))]
        while left:
            low, high = left.pop()
            match = best_match(words[low:high], family)
            if match:
                spans = spans or [m.span() for m in _WORD.finditer(_lower(text))]
                held, coverage, start, end = match
                yield held, chance[k, family], coverage, spans[low + start][0], spans[low + end - 1][1], family
                left += [(low, low + start), (low + end, high)]


def license_notices(text: str | None, model: LicenseModel) -> list[dict]:
    """Every notice of a whole text; of overlapping ones that with most words of a notice."""
    text = text or ""
    found = {(-held, -chance, -coverage, start + at, end + at, family)
             for at in range(0, len(text), _SLICE)
             for held, chance, coverage, start, end, family in _predicted(text[at:at + _SLICE + _SHARED], model)}
    taken: list[dict] = []
    for _, chance, coverage, start, end, family in sorted(found):
        if all(end <= t["start"] or start >= t["end"] for t in taken):
            taken.append({"start": start, "end": end, "paragraph": text.count("\n", 0, start), "family": FAMILIES[family],
                          "probability": float(-chance), "coverage": -coverage, "text": text[start:end]})
    return sorted(taken, key=lambda t: t["start"])


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per licence notice: ``doc_id, paragraph, family, probability, coverage, text``.

    ``paragraph`` is the line on which the notice starts, counted from 0, and
    ``text`` the notice as written.  Documents without a notice, null and empty
    texts among them, have no row; repeated rows are judged each.
    """
    kind = "array<struct<paragraph:long,family:string,probability:double,coverage:double,text:string>>"
    fields = ("paragraph", "family", "probability", "coverage", "text")
    find = F.pandas_udf(lambda texts: pd.Series([[{f: n[f] for f in fields} for n in license_notices(t, model)]
                                                 for t in texts], dtype=object), kind)
    return documents.select("doc_id", F.explode(find("text")).alias("found")).select("doc_id", "found.*")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return find_licenses(documents, train_license_model(license_samples(documents)))
