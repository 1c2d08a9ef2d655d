"""Judge urls by given host rules and, where none fits, by mined association rules.

Urls that a host rule decides are the labelled examples. Spark's FP-growth finds
combinations of url tokens that come with one verdict; rules below the support
and confidence thresholds are pruned. A url meets the mined rules through an
inverted index from token to rule, and the most confident complete match decides.

Tokens come from all of a url: every host name, path part and query name.
Tokens that always occur together are mined as one, so that a url with many
parts of the same origin does not multiply the combinations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.session import materialize

SUPPORT = 0.005
CONFIDENCE = 0.6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the url, or null; a rule covers all subdomains of its host."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, _, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Tokens of the whole url: host names counted from the right, path parts and query names with digits as 0, path depth."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(f"{kind}="), F.regexp_replace(p, r"[0-9]+", "0")))

    hosts = F.transform(F.reverse(F.split(url_host(url), r"\.")), lambda name, k: F.concat(F.lit("host"), k.cast("string"), F.lit("="), name))
    parts = F.split(url_path(url), "/")
    asked = F.split(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit("")), "&")
    depth = F.concat(F.lit("depth="), F.size(F.filter(parts, lambda p: p != "")).cast("string"))
    names = F.transform(asked, lambda pair: F.substring_index(pair, "=", 1))
    return F.array_distinct(F.concat(hosts, named("path", parts), named("query", names), F.array(depth)))


def frequent_tokens(judged: DataFrame, support: float = SUPPORT) -> dict[str, str]:
    """Each token of at least ``support`` of the rows of ``judged``, and the one that stands for it.

    Tokens of exactly the same rows share one. At most (tokens a row) / ``support``
    tokens can be this frequent, however many rows there are.
    """
    row = F.xxhash64("tokens")
    spread = judged.select(F.explode("tokens").alias("token"), row.alias("row"))
    counts = spread.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.pmod("row", F.lit(1 << 24))).alias("total"), F.bit_xor("row").alias("mark"))
    found = counts.where(F.col("n") >= support * judged.count())
    together = found.groupBy("n", "total", "mark").agg(F.collect_list("token").alias("tokens"))
    return {token: min(r.tokens) for r in together.collect() for token in r.tokens}


def mine_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(rule_id, tokens, verdict, confidence, support) mined from ``judged`` (tokens, verdict)."""
    baskets = judged.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    told = F.col("consequent")[0]
    return materialize(
        model.associationRules.where(told.startswith("verdict=")).select(
            F.array_sort("antecedent").alias("tokens"), F.substring_index(told, "=", -1).alias("verdict"), "confidence", "support"
        ).withColumn("rule_id", F.xxhash64("tokens", "verdict"))
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` maps ``host/path`` to a verdict. A url without a fitting rule gets
    the verdict of the most confident mined rule whose tokens it all has (ties:
    more support, then more tokens, then a verdict other than ``default``), or ``default`` if
    none matches or no url was decided by a rule. A null url and one without
    ``://`` have an empty host and path. Equal urls are judged once.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), url_tokens(F.col("url")).alias("tokens"))
    given = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    read = read.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    read = read.withColumn("given", F.when(F.col("rule").isNotNull(), given[F.col("rule")]))
    judged = read.where("given is not null").select("tokens", F.col("given").alias("verdict"))
    if judged.isEmpty():
        return read.select("page_id", "host", "path", "rule", F.coalesce("given", F.lit(default)).alias("verdict"))
    stands = frequent_tokens(judged)
    meaning = F.create_map(*(F.lit(x) for pair in stands.items() for x in pair)) if stands else F.lit(None).cast("map<string,string>")
    telling = F.array_sort(F.array_distinct(F.array_compact(F.transform("tokens", lambda t: F.element_at(meaning, t)))))
    read, judged = read.withColumn("tokens", F.coalesce(telling, F.array())), judged.withColumn("tokens", telling)
    unsure = read.where("given is null").select("tokens").distinct()
    mined = mine_rules(judged)
    index = mined.select(F.explode("tokens").alias("token"), F.size("tokens").alias("needs"), "rule_id", "verdict", "confidence", "support")
    met = (
        unsure.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
        .groupBy("tokens", "rule_id", "needs", "verdict", "confidence", "support").agg(F.count("*").alias("has")).where("has = needs")
    )
    order = F.struct("confidence", "support", "needs", F.when(F.col("verdict") == default, 0).otherwise(1))
    best = met.groupBy("tokens").agg(F.max_by("verdict", order).alias("learned"))
    return read.join(best, "tokens", "left").select("page_id", "host", "path", "rule", F.coalesce("given", "learned", F.lit(default)).alias("verdict"))
