"""Labels for new values, learned from the values that already have some.

Each phrase of one to four words is a sign of the labels that its values carry.
A new value gets the labels that its most telling phrases point to, so values
built from known phrases need no model call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.text import strip_ws

LONGEST_PHRASE = 4
LIKELY = 0.5


def phrases(value: Column) -> Column:
    """Distinct lower-cased phrases of one to four words."""
    def of(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)))
        return F.flatten(F.transform(starts, lambda at: F.array(*(F.array_join(F.slice(words, at, n), " ") for n in range(1, LONGEST_PHRASE + 1)))))

    words = F.filter(F.split(F.lower(value), r"\s+"), lambda w: w != "")
    return F.array_distinct(F.flatten(F.transform(F.array(words), of)))  # the outer array splits each value once


def phrase_keys(value: Column) -> Column:
    """64-bit hashes of the phrases: a value has some thirty, so their texts would be many times the input."""
    return F.transform(phrases(value), lambda phrase: F.xxhash64(phrase))


def learn_phrases(known: DataFrame) -> DataFrame:
    """(phrase, signs) for each phrase key from ``known`` (raw_value, labels): labels with the share of the phrase's values that carry them.

    Spellings of a label that differ in case count as one, written as most often.
    One more value without the label is assumed, so rare phrases prove little. A
    phrase keeps its likely labels, or else its best one.
    """
    filled = F.filter("labels", lambda x: x.isNotNull() & (strip_ws(x) != ""))
    keys = F.array_distinct(F.transform(filled, lambda x: F.lower(x)))
    # A null key beside a value's labels counts the value itself, so phrases are dealt out once for both counts.
    values = known.select(phrase_keys(F.col("raw_value")).alias("phrases"), F.concat(F.array(F.lit(None).cast("string")), F.coalesce(keys, F.array().cast("array<string>"))).alias("keys"))
    counts = values.select(F.explode("phrases").alias("phrase"), "keys").select("phrase", F.explode("keys").alias("key")).groupBy("phrase", "key").agg(F.count("*").alias("n"))
    spelling = known.select(F.explode(filled).alias("label")).groupBy("label").agg(F.count("*").alias("n"))
    spelling = spelling.groupBy(F.lower("label").alias("key")).agg(F.max_by("label", F.struct("n", "label")).alias("label"))
    in_phrase = Window.partitionBy("phrase")
    counts = counts.withColumn("values", F.max(F.when(F.col("key").isNull(), F.col("n"))).over(in_phrase)).where("key is not null")
    shares = counts.join(spelling, "key")
    sign = F.struct((F.col("n") / (F.col("values") + 1)).alias("share"), "label")
    likely = F.collect_list(F.when(sign["share"] > LIKELY, sign))
    signs = shares.groupBy("phrase").agg(likely.alias("likely"), F.max(sign).alias("best"))
    return signs.select("phrase", F.when(F.size("likely") > 0, F.col("likely")).otherwise(F.array("best")).alias("signs"))


def predict_labels(values: DataFrame, known: DataFrame) -> DataFrame:
    """raw_value, labels and confidence_score for each distinct ``raw_value`` of ``values``.

    A value gets every label that one of its phrases makes likely, surest first,
    or else the best single one. The confidence is that of its least sure label. A value
    without any known phrase gets the most frequent label with that label's share,
    and an empty list at confidence 0 if ``known`` has no labels.
    """
    values = values.select("raw_value").distinct()
    met = values.select(F.xxhash64("raw_value").alias("value"), F.explode(phrase_keys(F.col("raw_value"))).alias("phrase"))
    signs = met.join(learn_phrases(known), "phrase").select("value", F.explode("signs").alias("sign"))
    # A value has few phrases and each has few signs, so all of them fit in one row; a label's first sign is its surest.
    ranked = signs.groupBy("value").agg(F.sort_array(F.collect_list("sign"), asc=False).alias("signs"))
    ranked = ranked.select("value", F.filter("signs", lambda s, i: F.array_position(F.col("signs.label"), s["label"]) == i + 1).alias("ranked"))
    likely = F.filter("ranked", lambda s: s["share"] > LIKELY)
    chosen = ranked.select("value", F.when(F.size(likely) > 0, likely).otherwise(F.slice("ranked", 1, 1)).alias("chosen"))

    each = known.select(F.explode(F.array_distinct("labels")).alias("label")).where(strip_ws(F.col("label")) != "")
    usual = each.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").first()
    share = usual.n / known.count() if usual else 0.0
    fallback = F.array(F.struct(F.lit(share).alias("share"), F.lit(usual.label).alias("label"))) if usual else F.expr("cast(array() as array<struct<share: double, label: string>>)")
    given = values.join(chosen, F.xxhash64("raw_value") == F.col("value"), "left").select("raw_value", F.coalesce("chosen", fallback).alias("chosen"))
    return given.select("raw_value", F.col("chosen.label").alias("labels"), F.coalesce(F.array_min("chosen.share"), F.lit(0.0)).alias("confidence_score"))
