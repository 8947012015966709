"""Search for licence notices in documents.

Fixed phrases are found as consecutive words, with their places.  Notices
that differ in punctuation, line breaks or a few words are found by a
set-similarity join with templates: a text matches a template when some run
of its words, half as long again as the template, holds at least
``threshold`` of the template's distinct words.  Runs cross line breaks and
blank lines.  Where one notice would match another licence's template too,
the words that only one of the two has decide.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.text import ascii_lower, whole, written

#: Phrase and label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and notice, as the licences word it.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License which is available at"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License. To view a copy of this license, visit"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike International License. To view a copy of this license, visit"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial International License. To view a copy of this license, visit"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution NoDerivatives International License. To view a copy of this license, visit"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution NonCommercial ShareAlike International License. To view a copy of this license, visit"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution NonCommercial NoDerivatives International License. To view a copy of this license, visit"),
]

#: What parts the words of lower-cased texts: all ASCII characters but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text, each with one space before and after it; one space if there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), ascii_lower(text), F.lit(" ")), GAP, " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(spaced: Column, phrase: str, n_words: Column) -> Column:
    """How often a phrase occurs, and the word positions of its first and last place; NULL if it doesn't."""
    inside = f" {phrase} "
    n = F.regexp_count(spaced, F.lit(f" {phrase}(?= )"))
    first = _spaces(F.substring_index(spaced, inside, 1))
    last = n_words - _spaces(F.substring_index(spaced, inside, -1)) - len(phrase.split())
    return F.when(F.contains(spaced, F.lit(inside)), F.struct(n.cast("bigint").alias("n"), first.cast("bigint").alias("first"), last.cast("bigint").alias("last")))


def template_words(spark, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """One row per template: ``template``, ``label``, its distinct ``words``, and what a run of words must meet.

    ``span`` is the length of a run.  ``own`` are words that a run must hold
    and ``foreign`` words that it must not: those that tell the template from
    another licence's, if that one's notice would match it.
    """
    rows = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates)], "template int, label string, text string")
    cut = rows.select("template", "label", F.split(F.trim(spaced_words(F.col("text"))), " ").alias("words")).collect()  # a fixed list
    found = []
    for t in cut:
        mine, own, foreign = set(t.words), set(), set()
        for other in cut:
            if other.label != t.label and len(mine & set(other.words)) >= math.ceil(len(mine) * threshold):
                own |= mine - set(other.words)
                foreign |= set(other.words) - mine
        found.append((t.template, t.label, sorted(mine), math.ceil(1.5 * len(t.words)), sorted(own), sorted(foreign)))
    return spark.createDataFrame(found, "template int, label string, words array<string>, span int, own array<string>, foreign array<string>")


def best_run(run: Column, wanted: Column, span: Column, own: Column, foreign: Column) -> Column:
    """The most words of a template that ``span`` consecutive words of ``run`` hold, fewer at its ends."""
    blank = F.array_repeat(F.lit(""), span)  # so that a notice at an end is also seen without its neighbour
    padded = F.concat(blank, run, blank)

    def held(start: Column) -> Column:
        part = F.slice(padded, start, span)
        fits = (F.size(F.array_except(own, part)) == 0) & ~F.arrays_overlap(foreign, part)
        return F.when(fits, F.size(F.array_intersect(wanted, part))).otherwise(0)

    return F.array_max(F.transform(F.sequence(F.lit(1), F.size(run) + span + 1), held))


def ranked_words(templates: DataFrame, counts: DataFrame, threshold: float) -> DataFrame:
    """The words of each template, rarest first: ``template``, ``word``, its place ``at``, ``size`` and ``need``.

    ``counts`` tells how many texts hold a ``word``.  To miss the threshold's
    ``need`` words, a template can spare |T| - need of them, so whatever
    matches it holds one of its first |T| - need + 1 words: its ``prefix``.
    """
    cut = templates.select("template", F.explode("words").alias("word"), F.size("words").alias("size"))
    cut = cut.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    cut = cut.withColumn("need", F.ceil(F.col("size") * threshold).cast("int"))
    at = F.row_number().over(Window.partitionBy("template").orderBy("n", "word")) - 1
    return written(cut.withColumn("at", at).withColumn("prefix", F.col("at") <= F.col("size") - F.col("need")), "license-words")


def matching_blocks(blocks: DataFrame, templates: DataFrame, ranked: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``block`` and ``label`` with ``score``, the largest share of the template's words in a run of the block.

    ``blocks`` has ``block``, ``run``, its words in order, and ``words``: the
    distinct ones that occur in any template.  A run can hold no more of a
    template than its block, so pairs are first formed on ``words``, ordered
    like the templates'.  Pairs share a word of the template's prefix, and are
    dropped if the block has too few words or the places of the shared word
    leave too few behind it in either.  The templates are a fixed list, so the
    join side is small.
    """
    order = ranked.select("word", "n").distinct().orderBy("n", "word").agg(F.collect_list("word").alias("order"))
    whole_order = order.first()["order"]  # the words of the templates, a fixed list
    by_rank = F.array(*[F.lit(w) for w in whole_order]) if whole_order else F.array().cast("array<string>")
    ordered = blocks.withColumn("words", F.array_intersect(by_rank, "words"))
    prefix = ranked.where("prefix").select("template", "word", "size", "need", "at")
    placed = ordered.select("block", "run", "words", F.posexplode("words").alias("spot", "word"))
    enough = F.size("words") >= F.col("need")
    room = 1 + F.least(F.col("size") - F.col("at") - 1, F.size("words") - F.col("spot") - 1) + F.least(F.col("at"), F.col("spot")) >= F.col("need")
    pairs = placed.join(prefix, "word").where(enough & room).groupBy("block", "template").agg(F.first("words").alias("words"), F.first("run").alias("run"))
    both = pairs.join(templates.withColumnRenamed("words", "wanted"), "template")
    least = F.ceil(F.size("wanted") * threshold)
    near = both.where(F.size(F.array_intersect("words", "wanted")) >= least)
    held = near.withColumn("held", best_run(*map(F.col, ("run", "wanted", "span", "own", "foreign"))))
    return held.where(F.col("held") >= least).select("block", "label", (F.col("held") / F.size("wanted")).alias("score"))


def scan(
    docs: DataFrame, text: str = "text", carry: list[str] | None = None, phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8,
) -> DataFrame:
    """Each row with its phrase places, the labels found and the best template score.

    Blocks overlap by half, so that every run of words that a template asks
    for lies whole in one; only texts that hold a word of a template's prefix,
    by the frequencies of all texts, are cut into blocks.  ``doc`` holds the carried columns (all by default).  A NULL text has no words; a
    text without any finding has empty label strings, NULL positions and
    score 0; repeated rows are scanned each for itself.
    """
    spark = docs.sparkSession
    wanted = template_words(spark, templates, threshold)
    fixed = wanted.select("words", "span").collect()
    known = F.array(*[F.lit(w) for w in sorted({w for t in fixed for w in t.words})]).cast("array<string>")
    step = max([t.span for t in fixed], default=1)
    body = docs.select(F.struct(*[docs[c] for c in carry or docs.columns]).alias("doc"), whole(docs[text]).alias("text"))
    spaced = body.withColumn("spaced", spaced_words(F.col("text"))).withColumn("n_words", (_spaces(F.col("spaced")) - 1).cast("bigint"))
    places = F.array(*[phrase_places(F.col("spaced"), p, F.col("n_words")) for p in phrases])
    labels = F.array(*[F.when(F.contains("spaced", F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items()])
    held = spaced.withColumn("held", F.array_intersect(F.split("spaced", " "), known))
    counts = held.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    ranked = ranked_words(wanted, counts, threshold)
    prefixes = ranked.where("prefix").groupBy("template", "need").agg(F.collect_list("word").alias("words")).collect()  # a fixed list
    enough = [(F.size("held") >= t.need) & F.arrays_overlap("held", F.array(*map(F.lit, t.words))) for t in prefixes]
    found = held.select(
        F.monotonically_increasing_id().alias("row"), "doc", "n_words", F.array_compact(places).alias("places"),
        F.array_compact(labels).alias("base"), F.when(reduce(Column.__or__, enough, F.lit(False)), F.split(F.trim("spaced"), " ")).alias("own_words"),
    )
    found = written(found, "license-words")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("own_words") - step), F.lit(step))
    runs = found.where("own_words IS NOT NULL").select("row", F.posexplode(F.transform(starts, lambda i: F.slice("own_words", i, 2 * step))).alias("part", "run"))
    blocks = runs.select(F.struct("row", "part").alias("block"), "run", F.array_intersect("run", known).alias("words")).where(F.size("words") > 0)
    matches = matching_blocks(blocks, wanted, ranked, threshold)
    best = matches.groupBy(F.col("block.row").alias("of")).agg(F.collect_set("label").alias("more"), F.max("score").alias("score"))
    total = F.aggregate("places", F.lit(0).cast("bigint"), lambda a, p: a + p["n"])
    every = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    return found.join(best, F.col("row") == F.col("of"), "left").select(
        "doc", "n_words", total.alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
