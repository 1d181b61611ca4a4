"""Licence scan: where documents name or quote a licence, by a positional index of rare words.

Every notice in ``NOTICES`` has a key phrase that must stand in the text word for word. For each phrase
the index posts its two rarest words with their positions, rarity being the words' inverse document
frequency over the whole corpus. A file looks up only those words: each occurrence proposes the place
where the phrase would begin, the places of both words are intersected, and the phrase is verified
there. A phrase cannot stand anywhere without its rarest words, so no place is missed.

Texts are split into words once, by built-in functions, and all look-ups happen inside the row:
nothing but the few words' document frequencies is shuffled.

Words are runs of letters, digits and characters beyond ASCII, in lower case. ``base`` notices are the
plain licence names; the others are the method's own. Defined results: null and empty texts have no
words and no labels; repeated rows are scanned each; an empty table gives an empty result. Extra
columns are ignored.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.tables import read_text_table


class Notice(NamedTuple):
    """A label, its key phrase, the words usually before and after it, and whether it is a base label."""

    label: str
    phrase: str
    before: str = ""
    after: str = ""
    base: bool = False


#: Licence names and typical notices, as words. They hold no letter k: ``lower`` also turns the Kelvin
#: sign into a k, which the definition of a word does not.
NOTICES = [
    Notice("gpl", "gnu general public license", "licensed under the", "version", base=True),
    Notice("apache", "apache license", "licensed under the", "version 2 0", base=True),
    Notice("cc-by", "cc by", "licensed under", "4 0", base=True),
    Notice("mit", "mit license", "released under the", base=True),
    Notice("gpl-notice", "redistribute it and or modify it under the terms of the gnu", "you can", "general public license"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the"),
    Notice("agpl", "gnu affero general public license", "under the terms of the"),
    Notice("mpl", "mozilla public license", "subject to the terms of the"),
    Notice("epl", "eclipse public license", "under the terms of the"),
    Notice("bsd", "redistribution and use in source and binary forms", after="with or without modification are permitted"),
    Notice("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy", after="of this software"),
    Notice("cc-by-nc", "cc by nc", "licensed under", "4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under", "4 0"),
    Notice("cc0", "cc0 1 0 universal"),
]

NAMED_LICENCES_SQL = r"""
WITH w AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents
), p(label, phrase) AS (VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
                               ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), hits AS (
  SELECT doc_id, label, unnest(list_filter(range(len(w)), lambda i: w[i + 1:i + len(phrase)] = phrase)) AS place FROM w, p
), found AS (
  SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS labels FROM hits GROUP BY doc_id
)
SELECT w.doc_id, len(w.w) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word, coalesce(labels, '') AS base_labels
FROM w LEFT JOIN found USING (doc_id)
"""


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _literals(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def word_rarity(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of every word of ``vocabulary`` over all documents."""
    present = docs.select(F.explode(F.concat(
        F.array_intersect(words(F.col("text")), _literals(vocabulary)), F.array(F.lit("")))).alias("word"))
    seen = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    total = seen.get("", 0)
    return {w: math.log((total + 1) / (seen.get(w, 0) + 1)) for w in vocabulary}


def _places(hits: Column, phrase: list[str], rarity: dict[str, float]) -> Column:
    """Where the phrase's two rarest words agree that it would begin."""
    single = [w for w in phrase if phrase.count(w) == 1]
    posted = sorted(single, key=lambda w: (-rarity[w], w))[:2]
    starts = [F.transform(F.filter(hits, lambda h: h["word"] == w), lambda h: h["at"] - phrase.index(w)) for w in posted]
    return starts[0] if len(starts) == 1 else F.array_intersect(*starts)


def _agreement(text: Column, place: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    """The share of the whole notice, by rarity, that stands around a place of its key phrase."""
    before = notice.before.split()
    whole = [*before, *notice.phrase.split(), *notice.after.split()]
    weight = [rarity[w] + 1e-6 for w in whole]
    found = [F.when(F.get(text, place + (i - len(before))) == w, weight[i]).otherwise(0.0) for i, w in enumerate(whole)]
    return F.least(F.lit(1.0), sum(found, F.lit(0.0)) / sum(weight))


def licence_scan(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    ``n_base`` counts all places of base phrases, ``first_word`` and ``last_word`` are the smallest
    and largest of them; ``score`` is the best agreement with a whole notice, 0 without any."""
    vocabulary = sorted({w for n in notices for w in f"{n.before} {n.phrase} {n.after}".split()})
    rarity = word_rarity(docs, vocabulary)
    posted = sorted({w for n in notices for w in sorted(
        [w for w in n.phrase.split() if n.phrase.split().count(w) == 1], key=lambda w: (-rarity[w], w))[:2]})
    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    at = F.transform(F.col("words"), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    rare = F.when(F.arrays_overlap("words", _literals(posted)), F.filter(at, lambda h: h["word"].isin(posted)))
    looked = split.select("doc_id", F.size("words").cast("long").alias("n_words"), rare.alias("hits"),
                          F.when(rare.isNotNull(), F.col("words")).alias("words"))

    def verified(notice: Notice) -> Column:
        phrase = notice.phrase.split()
        places = F.filter(_places(F.col("hits"), phrase, rarity), lambda p: p >= 0)
        return F.transform(
            F.filter(places, lambda p: F.slice(F.col("words"), p + 1, len(phrase)) == _literals(phrase)),
            lambda p: F.struct(p.cast("long").alias("at"), F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"),
                               _agreement(F.col("words"), p, notice, rarity).alias("score")))

    found = F.when(F.size("hits") > 0, F.concat(*[verified(n) for n in notices]))
    empty = F.array().cast("array<struct<at:bigint,label:string,base:boolean,score:double>>")
    matched = looked.select("doc_id", "n_words", F.coalesce(found, empty).alias("found"))
    base = F.filter("found", lambda m: m["base"])
    names = lambda rows: F.array_join(F.array_sort(F.array_distinct(rows["label"])), ",")
    return matched.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["at"]).alias("first_word"),
        F.array_max(base["at"]).alias("last_word"), names(base).alias("base_labels"), names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.col("found")["score"]), F.lit(0.0)).alias("score"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licence_scan(read_text_table(spark, data_dir, "documents"))
