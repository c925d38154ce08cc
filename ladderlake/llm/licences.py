"""Licence scan: a positional index over rare words of licence phrases and notices.

Every template (a short phrase or a longer notice) is a list of words with their positions. The
index leaves out very common words, keeps the rest, and looks a file up by the key word of each
template that the fewest documents hold. A place where such a word stands proposes a start; the
template's other words then vote for the same start by their relative positions. A template is found
where its key words all stand in place and enough of the rest does, so any key word leads to every
match, and a file's labels don't depend on other documents.

Everything runs as built-in column functions. Null and empty texts give zero counts and empty
labels; repeated rows each give a row; other columns are left out.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from .frames import nonempty_text, settled

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """`key` is the part of `text` that must stand there in full; `base` phrases are counted apart."""

    label: str
    text: str
    key: str
    base: bool = False


BASE = [Template(label, text, text, True) for text, label in [
    ("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]]

NOTICES = [
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free software"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license", "gnu affero general public license"),
    Template("apache", "you may obtain a copy of the license at http www apache org licenses", "apache org licenses"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    Template("bsd", "bsd license", "bsd license"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("cc0", "creative commons zero", "creative commons zero"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released"),
    Template("all-rights-reserved", "all rights reserved", "rights reserved"),
]

# Words too common to index; a notice is recognised by its other words.
COMMON = set("a all and any are at can in into is it may of or that the this to under use with without you".split())


def postings(templates: list[Template]) -> list[tuple]:
    """(template, label, base, length, key length, word, offset, in key) for each indexed word."""
    rows = []
    for number, t in enumerate(templates):
        words, key = t.text.split(), t.key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        held = [(i, w) for i, w in enumerate(words) if w not in COMMON or at <= i < at + len(key)]
        rows += [(number, t.label, t.base, len(held), len(key), w, i, at <= i < at + len(key)) for i, w in held]
    return rows


def _struct(names: list[str], values: tuple) -> Column:
    return F.struct(*[F.lit(v).alias(n) for n, v in zip(names, values)])


def scan_licences(docs: DataFrame, templates: list[Template] = BASE + NOTICES, min_share: float = 0.8) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): word count, places of base phrases and labels.

    `score` is the largest share of a found template's indexed words that stand in place, else 0.
    """
    spark = docs.sparkSession
    names = ["template", "label", "base", "n_held", "n_key", "word", "offset", "in_key"]
    index = spark.range(1).select(F.inline(F.array(*[_struct(names, x) for x in postings(templates)])))
    vocabulary = sorted({x[5] for x in postings(templates)})

    # The Kelvin sign alone turns into an ASCII letter when lower-cased, and only A-Z should.
    lowered = F.lower(F.replace(nonempty_text(), F.lit("K"), F.lit("é")))
    words = docs.select("doc_id", F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))), lambda x: x["word"].isin(vocabulary))
    files = settled(words.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits")))

    held = files.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    # One row for each template: the key word that the fewest documents hold, so the one of highest IDF.
    rarest = (index.filter("in_key").join(F.broadcast(held), "word", "left").groupBy("template")
              .agg(F.min(F.struct(F.coalesce("n_docs", F.lit(0)).alias("n"), "word", "offset")).alias("rare")).select("template", "rare.word", "rare.offset").collect())
    rare = {x["word"] for x in rarest}
    proposes = F.lit(False)
    for x in rarest:
        proposes = proposes | ((F.col("template") == x["template"]) & (F.col("offset") == x["offset"]))

    looked_up = files.filter(F.exists("hits", lambda x: x["word"].isin(sorted(rare)))).select("row", F.inline("hits"))
    found = (looked_up.join(F.broadcast(index.withColumn("rare", proposes)), "word")
             .groupBy("row", "template", "label", "base", "n_held", "n_key", (F.col("place") - F.col("offset")).alias("start"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("in_key").alias("n_in_key"), F.max("rare").alias("rare"))
             .filter((F.col("start") >= 0) & F.col("rare") & (F.col("n_in_key") == F.col("n_key")) & (F.col("n") >= F.lit(min_share) * F.col("n_held"))))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    by_file = found.groupBy("row").agg(
        F.count_if("base").alias("n_base"), F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max(F.col("n") / F.col("n_held")).alias("score"))
    return files.drop("hits").join(by_file, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
