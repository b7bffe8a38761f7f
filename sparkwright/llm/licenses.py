"""License notices in documents by an exact set-similarity join with notice templates.

For each template, texts are cut into overlapping blocks twice as long as the template, half a
block apart, so any notice lies whole in one block and scattered words do not make one. A block
matches a template when it holds at least ``CONTAINMENT`` of the template's distinct words, among
them those that tell the license from others with the same wording, and none of the words that
make it another license. Words are ordered from rare to
common over all documents; a block that matches must hold one of the template's first
(rarest) words, so only blocks around those words are looked at. Length and positional
bounds drop most of the rest before words are compared. No matching block is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tokens import Chunk, HashSet, chunks, word_hashes
from sparkwright.sources.tables import read_table

CONTAINMENT = 0.8

# Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common notices: (label, text).
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
]

# Words that tell a license from others; a template that has them matches no block without them.
TELLING = {"mit": "mit", "apache": "apache", "gpl": "gnu", "cc-by": "attribution", "cc-by-nc": "nc noncommercial",
           "cc-by-sa": "sa sharealike", "cc-by-nc-sa": "nc sa noncommercial sharealike"}

# Words that make a notice that of another license.
BARRED = {"cc-by": "nc sa nd noncommercial sharealike noderivatives noderivs", "cc-by-nc": "sa nd sharealike noderivatives noderivs",
          "cc-by-sa": "nc nd noncommercial noderivatives noderivs", "cc-by-nc-sa": "nd noderivatives noderivs"}


@dataclass
class Template:
    """Distinct words of a notice, as numbers in rare-to-common order; ``telling`` marks those no block may lack.

    ``barred`` are the words that no block may hold, ``length`` is the number of words in the notice.
    """

    label: str
    words: np.ndarray
    needed: int
    telling: np.ndarray
    barred: np.ndarray
    length: int

    @property
    def prefix(self) -> np.ndarray:
        return self.words[:len(self.words) - self.needed + 1]


def _hashes(text: str) -> np.ndarray:
    return word_hashes(next(chunks([text], accents=False)))[0]


def word_order(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, barred: dict[str, str] = BARRED) -> np.ndarray:
    """Hashes of the templates' words and the ``barred`` ones from the rarest to the most common over all ``docs``."""
    known = HashSet(np.unique(np.concatenate([_hashes(text) for text in [*(text for _, text in templates), *barred.values()]])))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(known.values), dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"], accents=False):
                total += np.bincount(known.find(word_hashes(chunk)[0])[1], minlength=len(total))
        yield pd.DataFrame({"word": np.arange(len(total)), "count": total})

    counts = (docs.select("text").mapInPandas(count, "word int, count bigint")
              .groupBy("word").agg(F.sum("count").alias("count")).toPandas())
    total = np.zeros(len(known.values), dtype=np.int64)
    total[counts["word"]] = counts["count"]
    return known.values[np.argsort(total, kind="stable")]


def prepare(order: np.ndarray, templates: list[tuple[str, str]] = TEMPLATES,
            containment: float = CONTAINMENT, telling: dict[str, str] = TELLING, barred: dict[str, str] = BARRED) -> list[Template]:
    """Templates as word numbers in ``order``."""
    number = {int(word): i for i, word in enumerate(order)}
    prepared = []
    for label, text in templates:
        hashes = _hashes(text)
        words = np.array(sorted({number[int(h)] for h in hashes}))
        own = [number.get(int(h), -1) for h in _hashes(telling.get(label, ""))]
        wrong = np.array([number[int(h)] for h in _hashes(barred.get(label, ""))], dtype=int)
        prepared.append(Template(label, words, math.ceil(containment * len(words) - 1e-9), np.isin(words, own), wrong, len(hashes)))
    return prepared


def matches(chunk: Chunk, hashes: np.ndarray, known: HashSet, rank: np.ndarray, templates: list[Template]) -> list[tuple[int, int, int, float]]:
    """(doc, first word, template, containment) of every block that matches a template."""
    word, member = known.find(hashes)
    number = rank[member]
    bounds = np.searchsorted(chunk.doc, np.arange(chunk.count + 1))
    found = []
    for t, template in enumerate(templates):
        at = word[np.isin(number, template.prefix)]
        doc, step = chunk.doc[at], template.length
        block = (at - bounds[doc]) // step
        # A word lies in the block that starts at or before it and in the one before that.
        starts = np.unique(np.r_[bounds[doc] + block * step, bounds[doc] + np.maximum(block - 1, 0) * step])
        for start in starts:
            end = min(start + 2 * step, bounds[chunk.doc[start] + 1])
            if end - start < template.needed:
                continue
            own = np.unique(number[np.searchsorted(word, start):np.searchsorted(word, end)])
            place = np.searchsorted(own, template.words)
            shared = own[np.minimum(place, len(own) - 1)] == template.words
            first = int(shared.argmax())
            # After the first shared word, no more can be shared than either side has left.
            if min(len(template.words) - first, len(own) - place[first]) < template.needed:
                continue
            if shared.sum() >= template.needed and shared[template.telling].all() and not np.isin(template.barred, own).any():
                found.append((int(chunk.doc[start]), int(start - bounds[chunk.doc[start]]), t, float(shared.mean())))
    return found


def _places(hashes: np.ndarray, doc: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Words at which ``phrase`` stands inside one document."""
    at = np.flatnonzero(hashes[:len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else np.array([], int)
    for k in range(1, len(phrase)):
        at = at[hashes[at + k] == phrase[k]]
    return at[doc[at] == doc[at + len(phrase) - 1]]


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
         containment: float = CONTAINMENT, telling: dict[str, str] = TELLING, barred: dict[str, str] = BARRED) -> DataFrame:
    """License evidence of every document.

    Columns: doc_id, n_words, ``places`` (label, word) of every named phrase and ``blocks``
    (label, word, containment) of every block that matches a template; word counts from 0 and
    is the start of the phrase or block. Beside the notice of a stricter license, that of a plain
    one is not told apart from it. Only A-Z are lower-cased. Null and wordless texts have
    empty lists; repeated rows are kept; other columns are not read.
    """
    order = word_order(docs, templates, barred)
    prepared = prepare(order, templates, containment, telling, barred)
    wanted = [(label, _hashes(phrase)) for phrase, label in phrases.items()]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = HashSet(order)
        rank = np.argsort(order)
        for batch in batches:
            for chunk in chunks(batch["text"], accents=False):
                hashes = word_hashes(chunk)[0]
                starts = np.searchsorted(chunk.doc, np.arange(chunk.count))
                places: list[list[dict]] = [[] for _ in range(chunk.count)]
                blocks: list[list[dict]] = [[] for _ in range(chunk.count)]
                for label, phrase in wanted:
                    for at in _places(hashes, chunk.doc, phrase):
                        doc = chunk.doc[at]
                        places[doc].append({"label": label, "word": int(at - starts[doc])})
                for doc, start, template, share in matches(chunk, hashes, known, rank, prepared):
                    blocks[doc].append({"label": prepared[template].label, "word": start, "containment": share})
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[chunk.first:chunk.first + chunk.count],
                                    "n_words": np.bincount(chunk.doc, minlength=chunk.count), "places": places, "blocks": blocks})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        search, "doc_id bigint, n_words bigint, places array<struct<label: string, word: bigint>>, "
                "blocks array<struct<label: string, word: bigint, containment: double>>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses named in every document: phrase counts and places, labels and a score.

    The score is 1 where a license is named by phrase, else the highest template containment
    of a matching block, else 0.
    """
    found = scan(read_table(spark, source_dir, "documents"))
    named, matched = F.col("places.label"), F.col("blocks.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(named, matched))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))
