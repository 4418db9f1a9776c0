"""Find licence names, notices and texts in documents with a positional
index of rare words.

Only documents that hold a telling word of some phrase or text are split
into words.  Their licence words and positions form an index.

* A phrase must stand word for word.  The two of its words that the fewest
  documents hold are looked up first; where they stand at the right distance
  from each other, the whole phrase is checked.
* A licence text may be reworded in places.  Of the text's words, those that
  the document holds and the fewest other documents do are looked up; enough
  of them must stand where the text has them, give or take some words, and so
  must all of the text's key phrases.

Everything is joins and sums over small tables of words.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table

# Licence names that count as base phrases: label and words.
NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
# Further names and opening words of notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "mozilla public license"),
    ("isc", "isc license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc", "creative commons attribution"),
]
# Licence texts: label, key phrases that each copy must have, and the text.
TEXTS = [
    ("mit", ["permission is hereby granted", "copies or substantial portions of the software"],
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
     "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
     "shall be included in all copies or substantial portions of the Software."),
    ("isc", ["permission notice appear in all copies", "for any purpose with or without fee"],
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", ["redistributions of source code must retain", "binary form must reproduce"],
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
     "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
     "the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("apache", ["except in compliance with the license", "warranties or conditions of any kind"],
     "you may not use this file except in compliance with the License. You may obtain a copy of the License. Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis, without "
     "warranties or conditions of any kind, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    ("gpl", ["free software foundation", "any later version"],
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This "
     "program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of "
     "merchantability or fitness for a particular purpose."),
]
# A text is found where ALIGNED_WORDS of a document's RARE_WORDS rarest words
# of it stand at most about SLACK_WORDS from their places.
RARE_WORDS, ALIGNED_WORDS, SLACK_WORDS = 8, 5, 24
LEAST_LETTERS = 6
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _phrases(spark: SparkSession) -> DataFrame:
    """phrase, label, base, size, word and its place in the phrase.  Key
    phrases of licence texts have no label."""
    named = NAMES + NOTICES + [(None, key) for _, keys, _ in TEXTS for key in keys]
    rows = [(k, label, k < len(NAMES), len(phrase.split()), word, at)
            for k, (label, phrase) in enumerate(named) for at, word in enumerate(phrase.split())]
    return F.broadcast(spark.createDataFrame(rows, "phrase int, label string, base boolean, size int, word string, at int"))


def _text_words(spark: SparkSession) -> DataFrame:
    """Which long words each licence text has, and where: licence, word, at."""
    rows = [(k, word, at) for k, (_, _, text) in enumerate(TEXTS) for at, word in enumerate(_words(text)) if len(word) >= LEAST_LETTERS]
    return F.broadcast(spark.createDataFrame(rows, "licence int, word string, at int"))


def _text_keys(spark: SparkSession) -> DataFrame:
    """Where each licence text has its key phrases: licence, phrase, key_at."""
    rows, phrase = [], len(NAMES + NOTICES)
    for k, (_, keys, text) in enumerate(TEXTS):
        for key in keys:
            words = " ".join(_words(text))
            rows.append((k, phrase, len(words[:words.index(key)].split())))
            phrase += 1
    return F.broadcast(spark.createDataFrame(rows, "licence int, phrase int, key_at int"))


def _may_hold_phrase(text: Column) -> Column:
    telling = sorted({max(phrase.split(), key=len) for phrase in [p for _, p in NAMES + NOTICES] + [keys[0] for _, keys, _ in TEXTS]})
    lower = F.lower(text)
    return reduce(lambda a, b: a | b, [F.contains(lower, F.lit(word)) for word in telling])


def word_index(texts: DataFrame) -> DataFrame:
    """text_key, position and word of every licence word in ``texts``, which
    are distinct and have text_key and text."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(WORD), F.lit(0))
    known = _phrases(texts.sparkSession).select("word").union(_text_words(texts.sparkSession).select("word")).distinct()
    return (texts.where(_may_hold_phrase(F.col("text"))).select("text_key", F.posexplode(words).alias("position", "word"))
                 .join(F.broadcast(known), "word").checkpoint())


def find_phrases(index: DataFrame, held: DataFrame) -> DataFrame:
    """Every place of every phrase: text_key, phrase, label, base, size and
    start (in words from 0).  ``held`` has each word's number of documents."""
    phrases = _phrases(index.sparkSession)
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("documents", F.lit(0)), "word", "at")
    rare = (phrases.join(F.broadcast(held), "word", "left").withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
                   .select("phrase", "word", "at"))
    start = (F.col("position") - F.col("at")).alias("start")
    possible = (index.join(F.broadcast(rare), "word").select("text_key", "phrase", start).where("start >= 0")
                     .groupBy("text_key", "phrase", "start").agg(F.count("*").alias("n")).where("n = 2").drop("n"))
    places = index.join(phrases, "word").select("text_key", "phrase", "label", "base", "size", start)
    return (places.join(possible, ["text_key", "phrase", "start"]).groupBy("text_key", "phrase", "label", "base", "size", "start")
                  .agg(F.count("*").alias("n")).where("n = size").drop("n"))


def find_texts(index: DataFrame, held: DataFrame, phrases: DataFrame) -> DataFrame:
    """Which documents have a licence text, perhaps reworded: text_key and
    licence (its number in TEXTS).  ``phrases`` come from find_phrases."""
    spark = index.sparkSession
    own, keys = _text_words(spark), _text_keys(spark)
    # Two overlapping rows of bins, so that neighbours always share one.
    def bins(offset: str) -> Column:
        half = F.floor(F.expr(offset) / SLACK_WORDS)
        return F.explode(F.array(half, half + 1)).alias("bin")
    keyed = (phrases.join(keys, "phrase").select("text_key", "licence", "phrase", bins("start - key_at"))
                    .groupBy("text_key", "licence", "bin").agg(F.count_distinct("phrase").alias("n_keys"))
                    .join(F.broadcast(keys.groupBy("licence").agg(F.count("*").alias("all_keys"))), "licence").where("n_keys = all_keys"))
    rarest = Window.partitionBy("text_key", "licence").orderBy("documents", "word")
    rare = (index.select("text_key", "word").distinct().join(F.broadcast(own.select("licence", "word").distinct()), "word")
                 .join(F.broadcast(held), "word").withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= RARE_WORDS)
                 .select("text_key", "licence", "word"))
    aligned = (index.join(own, "word").join(rare, ["text_key", "licence", "word"])
                    .select("text_key", "licence", "word", bins("position - at"))
                    .groupBy("text_key", "licence", "bin").agg(F.count_distinct("word").alias("n_words")).where(F.col("n_words") >= ALIGNED_WORDS))
    return aligned.join(keyed, ["text_key", "licence", "bin"]).select("text_key", "licence").distinct()


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases of each document row.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z
    is lower-cased.  Returns doc_id, n_words, n_base (places of base
    phrases), first_word and last_word (smallest and largest start of one,
    null without any), base_labels and labels (distinct, sorted,
    comma-joined; the second with those of notices and licence texts) and
    score: the share of ten words that the longest phrase covers, 0.5 at
    least for any phrase and 1 for a licence text.
    A null or empty text has no words and score 0.
    """
    texts = id_and_text(documents).withColumn("text_key", F.xxhash64("text"))
    index = word_index(texts.where(_may_hold_phrase(F.col("text"))).dropDuplicates(["text_key"]).select("text_key", "text"))
    held = index.groupBy("word").agg(F.count_distinct("text_key").alias("documents"))
    phrases = find_phrases(index, held).checkpoint()
    label = F.element_at(F.array(*[F.lit(label) for label, _, _ in TEXTS]), F.col("licence") + 1)
    whole = find_texts(index, held, phrases).select("text_key", label.alias("label"), F.lit(False).alias("base"), F.lit(10).alias("size"),
                                                    F.lit(None).cast("int").alias("start"))
    found = phrases.where("label is not null").select(*whole.columns).union(whole)
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    by_text = found.groupBy("text_key").agg(
        F.count_if("base").alias("n_base"), F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.5), F.max("size") / 10)).alias("score"))
    counted = texts.select("doc_id", "text_key", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(by_text, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases in every text of the documents table."""
    return scan_licenses(read_table(spark, folder, "documents"))
