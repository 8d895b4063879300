"""URL filter: rules for hosts and paths, and a character model for the rest.

Rules settle the URLs they fit.  From those, two smoothed variable-order
Markov models learn how accepted and rejected URLs are spelled; every other
URL is judged by the difference of its two log-likelihoods per character,
against a threshold calibrated on rule-settled URLs that were not learnt from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.shared import staged
from mercato.sources.tables import read_table

#: (host, path prefix, verdict); a rule also fits all subdomains of its host.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
ORDER = 4  # characters of context at most
#: Characters that models tell apart once letters are lower case and digits are 0: the rest of printable ASCII.
ALPHABET = 60
BINS = 1000  # score steps on either side of zero that a threshold can take
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def windows(url: Column) -> Column:
    """Every character of a URL with the ``ORDER`` before it, over a small alphabet."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(url), r"[0-9]", "0"), r"[^!-~]", "~")
    padded = F.concat(F.lit(" " * ORDER), plain)
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{ORDER + 1}}}))"), F.lit(1))


def window_ratios(counts: DataFrame) -> DataFrame:
    """``(window, ratio)``: log-likelihood difference of each window's last character.

    ``counts(window, allowed, blocked)`` holds every window in use, unseen ones
    with zero counts.  The probability after a context mixes its own counts
    with the probability after the next shorter context, so that each window
    leans on the longest context that was seen often enough.
    """
    model = None
    for order in range(ORDER + 1):
        gram = F.substring("window", -(order + 1), order + 1)
        grams = counts.groupBy(gram.alias("gram")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        # A context has at most ALPHABET successors, so no window partition is large.
        context = Window.partitionBy(F.substring("gram", 1, order) if order else F.lit(0))
        columns = [F.col("gram")]
        if order:
            grams = grams.join(model, F.substring(grams.gram, 2, order) == model.shorter, "left")
        for side in ("allowed", "blocked"):
            below = F.col(f"p_{side}") if order else F.lit(1 / ALPHABET)
            weight = 5.0
            columns.append(((F.col(side) + weight * below) / (F.sum(side).over(context) + weight)).alias(f"p_{side}"))
        model = grams.select(*columns).withColumnRenamed("gram", "shorter")
    return model.select(F.col("shorter").alias("window"), F.log(F.col("p_allowed") / F.col("p_blocked")).alias("ratio"))


def threshold(scored: DataFrame) -> DataFrame:
    """One row ``(threshold)``: where blocking below it errs least on both sides alike, in the middle of a gap.

    ``scored(score, verdict)`` is counted in ``2 * BINS`` steps of 0.01, so only that
    many rows are ordered.  Without examples of both verdicts nothing is blocked.
    """
    step = F.greatest(F.lit(-BINS), F.least(F.lit(BINS), F.floor(F.col("score") * 100))).cast("int")
    steps = scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    upto, everything = Window.orderBy("step"), Window.partitionBy(F.lit(0))
    lost = F.try_divide(F.sum("allow").over(upto), F.sum("allow").over(everything))
    missed = 1 - F.try_divide(F.sum("block").over(upto), F.sum("block").over(everything))
    following = F.coalesce(F.lead("step").over(upto), F.col("step") + 1)
    cuts = steps.select("step", ((F.col("step") + 1 + following) / 200).alias("middle"), (lost + missed).alias("error"))
    return cuts.where("error < 1").agg(F.min_by("middle", F.struct("error", "step")).alias("threshold"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every URL: ``(page_id, host, path, rule, verdict, score)``.

    ``rule`` is null where the model decides; ``score`` is the mean log-likelihood
    difference per character, positive for URLs spelled like accepted ones, and
    null for an empty or null URL, which is allowed.  Equal URLs are scored
    once and get equal verdicts; rows that repeat a ``page_id`` are returned each.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict, held_out = F.col("found.verdict"), F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    urls = pages.where("url != ''").groupBy("url").agg(F.first(verdict).alias("verdict"))
    # Distinct URLs are small beside their windows, so they are dealt to all tasks first; windows then carry a number only.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = staged(urls.select(F.monotonically_increasing_id().alias("number"), "*", held_out.alias("held_out")), "urls")
    places = (urls.repartition(tasks, "number").select("number", "verdict", "held_out", windows(F.col("url")).alias("windows"))
              .select("number", "verdict", "held_out", F.explode("windows").alias("window")))
    learnt = lambda side: F.count_if((F.col("verdict") == side) & ~F.col("held_out"))
    counts = staged(places.groupBy("window").agg(learnt("allow").alias("allowed"), learnt("block").alias("blocked")), "url-windows")
    scores = (places.select("number", "window").join(window_ratios(counts), "window")
              .groupBy("number").agg(F.avg("ratio").alias("score")).join(urls, "number").select("url", "score"))
    judged = staged(pages.join(scores, "url", "left").withColumn("held_out", held_out), "url-scores")
    examples = judged.where("held_out and score is not null and found is not null").select("score", verdict.alias("verdict"))
    by_model = F.when(F.col("score") < F.col("threshold"), "block").otherwise("allow")
    return (judged.withColumn("threshold", threshold(examples).scalar())
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce(verdict, by_model).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judge(read_table(spark, data_dir, "pages"))
