"""License notices in texts, found by an exact set-similarity join with a few templates.

A template is compared with blocks of text, the windows of as many words as it has itself. A block
holds the template if it has enough of its different words. Template words are ordered by how often
the corpus has them, rarest first, so that few blocks need comparing:

- prefix: a block with enough words has one of the template's rarest, as the others are too few;
- length: a block at a text's end may be too short to have enough;
- position: the words that follow the rarest common one in this order must suffice.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: All characters that separate words, once A-Z are lower case.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """Words in lower case; ``share`` of the different ones must be in a block, and if ``phrase``,
    the block must be the template word for word."""
    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


PHRASES = [Template(label, text, 1.0, True) for label, text in (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)]
NAMES = [Template(label, text, 1.0, True) for label, text in (
    ("apache", "apache license"),
    ("bsd", "bsd license"),
    ("lgpl", "lesser general public license"),
    ("mit", "mit license"),
    ("mpl", "mozilla public license"),
)]
NOTICES = [Template(label, text) for label, text in (
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"
            " that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"
            " general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
            " associated documentation files to deal in the software without restriction"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)]
TEMPLATES = (*PHRASES, *NAMES, *NOTICES)


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, GAPS), "")


def word_counts(documents: DataFrame, words: set[str]) -> dict[str, int]:
    """How often all texts have each of ``words``: one number per word comes to the driver."""
    found = documents.select(F.explode(F.filter(words_of(F.col("text")), lambda w: w.isin(*words))).alias("word"))
    return {word: n for word, n in found.groupBy("word").count().collect()}


def _index(templates: tuple[Template, ...], counts: dict[str, int]) -> tuple[Column, set[str]]:
    """The templates as an array of structs with their words in global order, and all prefix words."""
    entries, prefixes = [], set()
    for place, template in enumerate(templates):
        words = template.text.split()
        ordered = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        needed = -int(-template.share * len(ordered) // 1)
        prefix = ordered[:len(ordered) - needed + 1]
        prefixes.update(prefix)
        entries.append(F.struct(
            F.lit(place).alias("place"), F.lit(template.label).alias("label"), F.lit(template.text).alias("template"),
            F.lit(ordered).alias("ordered"), F.lit(prefix).alias("prefix"), F.lit(needed).alias("needed"),
            F.lit(len(words)).alias("width"), F.lit(words if template.phrase else []).alias("phrase")))
    return F.array(*entries), prefixes


def find_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Every document with the blocks of its text that hold a template: doc, n_words, blocks.

    A block has label and template, start (its first word, from 0), width (its words) and share (of
    the template's different words). Blocks that begin with a word of the template are reported, all
    of them, so a notice that reaches its share in several windows has several blocks; a window that
    begins elsewhere has no more than a later one. ``documents`` needs text; all its columns are kept
    in ``doc``. Null, empty and wordless texts have no blocks, repeated rows are looked at one by one.
    The order of words comes from the whole corpus, but any order gives the same blocks.
    """
    vocabulary = {word for template in templates for word in template.text.split()}
    index, prefixes = _index(templates, word_counts(documents, vocabulary))
    words, n_words = F.col("_words"), F.size("_words")

    def candidates(at: Column) -> Column:
        """Blocks around a prefix word that pass the filters, each as one number."""
        def of_template(t: Column) -> Column:
            later = t["needed"] - 1
            enough = F.size(t["ordered"]) - F.array_position(t["ordered"], F.get(words, at)) >= later
            starts = F.filter(F.sequence(F.greatest(at - t["width"] + 1, F.lit(0)), at), lambda start: (
                (F.least(t["width"], n_words - start) - 1 >= later) & F.array_contains(t["ordered"], F.get(words, start))))
            return F.when(enough, F.transform(starts, lambda start: start.cast("long") * len(templates) + t["place"]))

        return F.flatten(F.array_compact(F.transform(
            F.filter(index, lambda t: F.array_contains(t["prefix"], F.get(words, at))), of_template)))

    def measured(code: Column) -> Column:
        template = F.get(index, (code % len(templates)).cast("int"))
        start = F.floor(code / len(templates)).cast("int")
        block = F.slice(words, start + 1, template["width"])
        common = F.size(F.array_intersect(template["ordered"], block))
        holds = (common >= template["needed"]) & ((F.size(template["phrase"]) == 0) | (template["phrase"] == block))
        return F.when(holds, F.struct(template["label"].alias("label"), template["template"].alias("template"),
                                      start.alias("start"), template["width"].alias("width"),
                                      (common / F.size(template["ordered"])).alias("share")))

    rare = F.array_compact(F.transform(words, lambda word, at: F.when(word.isin(*prefixes), at)))
    return (documents.select(F.struct("*").alias("doc"), words_of(F.col("text")).alias("_words"))
            .select("doc", "_words", rare.alias("_rare"))
            .select("doc", n_words.cast("long").alias("n_words"), F.array_compact(F.transform(
                F.array_distinct(F.flatten(F.transform("_rare", candidates))), measured)).alias("blocks")))
