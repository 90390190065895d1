"""Line-first cleaning of documents.

Every line is judged on its own by punctuation, navigation and boilerplate rules. Lines that fail are
removed, and a document that loses too much of its text this way is rejected. Everything is a Spark
expression over one row, so the work needs no shuffle and no Python.

Words are runs of characters other than ASCII white space. A null text has no words and is rejected like an
empty one. Repeated rows are judged alike and all stay; other columns pass through unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]+"

# Phrases that mark a line as page furniture or a licence notice rather than prose.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "accept cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "sign up for our newsletter",
    "spdx-license-identifier",
)


def has_word(text: Column) -> Column:
    """Whether ``text`` holds anything but white space."""
    return text.rlike("[^ \\t\\n\\x0B\\f\\r]")


def line_passes(line: Column, max_symbols: float = 0.06, max_exclamations: float = 0.05, phrase_reach: int = 200,
                entry_length: int = 50) -> Column:
    """Whether a line reads as prose.

    Punctuation: the line holds a sentence end, and few exclamation marks and symbols. Navigation: it is no
    list of entries parted by bars, arrows or dots, of at most ``entry_length`` characters on average. Boilerplate:
    it holds less than one of the known phrases for every ``phrase_reach`` characters, about two sentences.
    """
    length = F.length(line)
    sentence = line.rlike("[.!?…。؟][\"'”’»)\\]]*([ \\t\\x0B\\f\\r]|$)")
    lowered = F.lower(line)
    # Few lines hold a phrase, so the phrases are only counted in those.
    phrases = F.regexp_count(lowered, F.lit("|".join(BOILERPLATE)))
    boilerplate = reduce(or_, (F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE)) & (phrases * phrase_reach >= length)
    # Most lines hold none of the counted characters, which one search settles.
    plain = ~line.rlike("[#*$%&|<>{}~^=\\\\»›·•/]|!!|![^!]+!")
    shouting = (length > 20) & (F.regexp_count(line, F.lit("!")) > length * max_exclamations)
    symbols = F.regexp_count(line, F.lit("[#*$%&|<>{}~^=\\\\]")) > length * max_symbols
    entries = F.size(F.split(line, " [|>»›·•/] "))
    navigation = (entries > 3) & (entries * entry_length >= length)
    return sentence & ~boilerplate & (plain | ~(shouting | symbols | navigation))


def repeated_window_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs at least twice in ``words``.

    Windows are sorted by hash so that equal ones are neighbours; a word in several such windows counts once.
    ``words`` must be a plain column, so that it is read and not computed again for each window.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("hash"), at.alias("at")),
    )
    return F.sort_array(windows)


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """Keep later filters on these columns above their computation.

    Spark would move a filter below it and put the columns' whole expressions there, where the arrays that they
    read are built anew for every element. It moves no filter through an explode.
    """
    others = [name for name in rows.columns if name not in names]
    return rows.select(*others, F.inline(F.array(F.struct(*names))))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    word_chars counts characters inside words. n_dup_lines counts lines with a word that equal an earlier
    line. n_repeat_words counts words in three-word windows found at least twice.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    lines = F.filter(F.split(whole, "\n"), has_word)
    out = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN)),
        "_lines": lines,
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": repeated_window_words(F.col("_words")),
    })
    windows = F.col("_windows")
    repeated = F.filter(windows, lambda w, k: (w["hash"] == F.get(windows, k - 1)["hash"])
                        | (w["hash"] == F.get(windows, k + 1)["hash"]))
    out = out.withColumn("_places", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    places = F.col("_places")
    covered = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(at - F.get(places, k - 1), F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    out = out.withColumn("n_repeat_words", total)
    return computed_once(out, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").drop(
        "_words", "_lines", "_windows", "_places")


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add clean_text (the lines that pass, in order) and lost_share (the part of the characters removed).

    Blank lines pass, and an empty text has lost nothing.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    passing = F.filter(F.split(whole, "\n"), lambda line: ~has_word(line) | line_passes(line))
    out = computed_once(docs.withColumn("clean_text", F.array_join(passing, "\n")), "clean_text")
    share = 1 - F.length("clean_text") / F.length(whole)
    return out.withColumn("lost_share", F.when(whole == "", F.lit(0.0)).otherwise(share))


def judge_documents(docs: DataFrame, text: str = "text", max_lost: float = 0.5, min_words: int = 50) -> DataFrame:
    """Add text statistics, the cleaned text and the verdict ``kept``.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with more than half of their words in
    repeated windows. Others are kept unless line cleaning removes more than ``max_lost`` of their text.
    Columns of ``docs`` named like an added one are replaced.
    """
    judged = clean_lines(text_statistics(docs, text), text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost_share") <= max_lost))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and the keep-or-reject verdict for every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept", "lost_share")
