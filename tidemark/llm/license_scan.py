"""Licence notices in texts by diagonal voting against templates.

Each run of consecutive words that a template also has votes for the diagonal
text position minus template position. Votes on neighbouring diagonals are one
notice with words added or missing; enough of the template must be there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import bound_batches
from tidemark.llm.words import byte_set, byte_values, run_hashes, text_chunks

GRAM = 3
SLACK = 8  # words that may be added or missing between parts of a notice; half a short template at most
GAPS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)) & ~byte_set((0x41, 0x5A))  # A-Z count as a-z

# Phrases that name a licence wherever they occur, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common notices, and their labels.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("reserved", "All rights reserved. No part of this publication may be reproduced, distributed or transmitted "
                 "in any form or by any means without the prior written permission of the publisher"),
)


def phrase_hashes(phrases: list[str], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in each phrase, one after the other."""
    found = []
    for _, _, texts in text_chunks(pa.array(phrases, pa.string()), GAPS, 1):
        found.append(run_hashes(texts.word_hashes(byte_values(fold_case=True)), size))
    return np.concatenate(found)


def named_licenses(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Places of licence names per text: id, doc, n_words, n_named, first_word, last_word, named."""
    sizes = {phrase: len(phrase.split()) for phrase in phrases}
    wanted = [(sizes[phrase], phrase_hashes([phrase], sizes[phrase])[0], label) for phrase, label in phrases.items()]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(fold_case=True)
        for batch in batches:
            for begin, end, texts in text_chunks(batch.column(1), GAPS):
                words, rows = texts.word_hashes(values), end - begin
                at, kinds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                runs = {size: run_hashes(words, size) for size in {size for size, _, _ in wanted}}
                for kind, (size, value, _) in enumerate(wanted):
                    found = np.flatnonzero(runs[size] == value)
                    owner = np.searchsorted(texts.first, found, "right") - 1
                    found = found[found + size <= texts.first[owner + 1]]
                    at.append(found)
                    kinds.append(np.full(len(found), kind))
                at, kinds = np.concatenate(at), np.concatenate(kinds)
                owner = np.searchsorted(texts.first, at, "right") - 1
                first, last = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
                np.minimum.at(first, owner, at - texts.first[owner])
                np.maximum.at(last, owner, at - texts.first[owner])
                labels: list[set[str]] = [set() for _ in range(rows)]
                for i, kind in zip(owner.tolist(), kinds.tolist()):
                    labels[i].add(wanted[kind][2])
                none = last < 0
                yield pa.record_batch({
                    "id": batch.column(0).slice(begin, rows), "doc": batch.column(2).slice(begin, rows),
                    "n_words": np.diff(texts.first),
                    "n_named": np.bincount(owner, minlength=rows), "first_word": pa.array(first, mask=none),
                    "last_word": pa.array(last, mask=none),
                    "named": pa.array([sorted(x) for x in labels], pa.list_(pa.string()))})

    return docs.select("id", "text", "doc").mapInArrow(
        places, "id long, doc long, n_words long, n_named long, first_word long, last_word long, named array<string>")


def rolling_grams(docs: DataFrame) -> DataFrame:
    """Every run of ``GRAM`` consecutive words of every text: id, at, gram."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(fold_case=True)
        for batch in batches:
            for begin, end, texts in text_chunks(batch.column(1), GAPS):
                places = np.maximum(np.diff(texts.first) - GRAM + 1, 0)
                owner = np.repeat(np.arange(end - begin), places)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(places) - places, places)
                runs = run_hashes(texts.word_hashes(values), GRAM)
                if len(at):
                    yield pa.record_batch({"id": batch.column(0).take(pa.array(owner + begin)), "at": at.astype(np.int32),
                                           "gram": runs[texts.first[owner] + at].view(np.int64)})

    return docs.select("id", "text").mapInArrow(grams, "id long, at int, gram long")


def template_grams(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """Word runs of the templates: gram, template, place, size (runs in the template)."""
    rows = []
    for number, (_, text) in enumerate(templates):
        hashes = phrase_hashes([text], GRAM).view(np.int64).tolist()
        rows += [(value, number, place, len(hashes)) for place, value in enumerate(hashes)]
    return spark.createDataFrame(rows, "gram long, template int, place int, size int")


def notices(docs: DataFrame, templates: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """Verified notices: id, label, start, end (words), share of the template found."""
    known = template_grams(docs.sparkSession, templates)  # a parameter of a few hundred rows
    votes = rolling_grams(docs).join(F.broadcast(known), "gram")
    diagonals = votes.groupBy("id", "template", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("end"))
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.least(F.lit(SLACK), F.col("size") / 2),
                       F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("notice", F.sum("apart").over(order))
    spans = merged.groupBy("id", "template", "size", "notice").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        F.min("start").alias("start"), (F.max("end") + GRAM).alias("end"))
    labels = F.element_at(F.array(*[F.lit(label) for label, _ in templates]), F.col("template") + 1)
    share = F.col("found") / F.col("size")
    near = F.col("end") - F.col("start") <= 2 * (F.col("size") + GRAM + SLACK)
    return spans.where(near & (share >= least)).select("id", labels.alias("label"), "start", "end",
                                                       share.alias("share"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  phrases: dict[str, str] | None = None, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = 0.7) -> DataFrame:
    """Licences of every text: those named by a phrase, and notices found by their wording.

    Returns ``id_col``, ``n_words``, ``n_named`` (places of phrases),
    ``first_word`` and ``last_word`` of them (null without any), ``named`` and
    ``labels`` (sorted lists), ``notices`` and ``score``: 1 if a phrase names a
    licence, else the largest share found of a template, else 0. ``least`` is
    the share that a notice needs. A null text counts as empty. Rows that repeat
    an id, or have none, are judged by their own text.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(id_col, text_col).alias("id"),
                       F.col(text_col).alias("text"))
    found = notices(docs, templates, least).groupBy("id").agg(
        F.collect_set("label").alias("labels"), F.max("share").alias("share"),
        F.collect_list(F.struct("start", "end", "label", "share")).alias("notices"))
    named = named_licenses(docs, PHRASES if phrases is None else phrases)
    none = F.array().cast("array<string>")
    return named.join(found, "id", "left").select(
        F.col("doc").alias(id_col), "n_words", "n_named", "first_word", "last_word", "named",
        F.array_sort(F.array_union("named", F.coalesce("labels", none))).alias("labels"), "notices",
        F.when(F.col("n_named") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
