"""Licence notices in texts, found by the rarest word that each of them must hold.

A template is a licence's name or a sentence of its notice, with a key phrase that must stand in it word by word. How many
texts hold each template word is counted over the whole corpus. The index then has one entry per template: the rarest word of
its key phrase and that word's place. Wherever a text has such a word, the template is laid over the text so that the two
places meet. A notice is found if its key phrase is in place and the other words in place carry enough weight, rare words
more than common ones. Everything is a column expression, so no row leaves the task that reads it.
"""

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What parts the words of a text without capitals A-Z: all of ASCII but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """``key``: the part of ``text`` that must be in place; the whole text if it is empty."""

    label: str
    text: str
    key: str = ""


NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
NOTICES = (
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "hereby granted free of charge"),
    Template("gpl", "this program is free software you can redistribute it and or modify it", "free software you can redistribute"),
    Template("apache", "you may not use this file except in compliance with the license", "in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
             "with or without fee"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "into the public domain"),
)
#: The share of a template's weight that must be in place.
LEAST_SHARE = 0.6


def _words(text: Column) -> Column:
    # Letters beyond A-Z change too; that neither joins nor parts words.
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), "")


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts of ``docs`` each of ``words`` stands; the number of all texts is under the empty word."""
    held = F.array_union(F.array(F.lit("")), F.filter(_words(F.col("text")), lambda word: word.isin(words)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return dict.fromkeys(words, 0) | {"": 0} | {row.word: row.n for row in counts.collect()}


def _indexed(template: Template, frequencies: dict[str, int]) -> Column:
    """A template as a constant: its words and weights, the places of its key phrase, and its index entry."""
    words, key = template.text.split(), (template.key or template.text).split()
    first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    weights = [log(2 + frequencies[""]) - log(1 + frequencies[word]) for word in words]
    at = min(range(first, first + len(key)), key=lambda i: (frequencies[words[i]], i))
    at = words.index(words[at], first)
    return F.struct(
        F.lit(template.label).alias("label"), F.lit(words).alias("words"),
        F.lit([weight / sum(weights) for weight in weights]).alias("weights"),
        F.lit(list(range(first, first + len(key)))).alias("key"), F.lit(words[at]).alias("entry"), F.lit(at).alias("at"))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES) -> DataFrame:
    """The places of licence notices in ``docs`` (doc_id, text), a row per row; other columns are ignored.

    Returns doc_id, n_words and places: an array of label, template (its number in ``templates``), start (the word where it
    begins, from 0; below 0 if a text begins inside a notice) and share (of the template's weight that is in place, up to 1),
    in the order of the text. A null text counts as empty and has no places; each row of a repeated document counts for itself.
    """
    docs = docs.select("doc_id", "text")
    frequencies = word_frequencies(docs, sorted({word for template in templates for word in template.text.split()}))
    indexed = F.array(*(
        F.struct(F.lit(number).alias("template"), _indexed(template, frequencies).alias("of"))
        for number, template in enumerate(templates)))
    entries = sorted({min((template.key or template.text).split(), key=frequencies.get) for template in templates})

    def laid(at: Column, entry: Column) -> Column:
        start, of = at - entry["of"]["at"], entry["of"]
        in_place = lambda i: F.coalesce(_get("words", start + i) == F.get(of["words"], i), F.lit(False))
        share = F.aggregate(F.sequence(F.lit(0), F.size(of["words"]) - 1), F.lit(0.0),
                            lambda total, i: total + F.when(in_place(i), F.get(of["weights"], i)).otherwise(0.0))
        return F.struct(of["label"].alias("label"), entry["template"].alias("template"), start.alias("start"),
                        F.when(F.forall(of["key"], in_place), F.least(F.round(share, 6), F.lit(1.0))).otherwise(0.0).alias("share"))

    every = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    hits = F.filter(every, lambda at: F.get("words", at).isin(entries))
    places = F.flatten(F.transform(hits, lambda at: F.transform(
        F.filter(indexed, lambda entry: entry["of"]["entry"] == F.get("words", at)), lambda entry: laid(at, entry))))
    places = F.filter(places, lambda place: place["share"] >= LEAST_SHARE)
    by_place = lambda a, b: F.when(a["start"] == b["start"], a["template"] - b["template"]).otherwise(a["start"] - b["start"])
    return (docs.withColumn("words", _words(F.col("text")))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.array_sort(places, by_place).alias("places")))


def _get(words: str, at: Column) -> Column:
    return F.when(at >= 0, F.get(words, at))
