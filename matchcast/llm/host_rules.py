"""Quality rules judged by host: failure rates per domain, shrunk towards all hosts'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import let, plain_text, settled

#: A text fails as too short below this many words, and as repetitive if more
#: than this share of its words stand in three-word windows it holds twice.
MIN_WORDS = 50
MAX_REPEATED = 50
#: Softer rules, which count towards the host's rate only: symbols per 100
#: words, repeated lines per 100 words, and mean word length.
MAX_SYMBOLS = 50
MAX_DUP_LINES = 20
WORD_LENGTH = (2.0, 15.0)
#: A host loses all its documents if its odds of failing are this many times those
#: of all hosts, even with its rate taken lower by so many standard deviations.
MAX_ODDS = 3.0
DEVIATIONS = 2.0

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def judge_documents(docs: DataFrame, host: Column | None = None, max_odds: float = MAX_ODDS) -> DataFrame:
    """Word and line counts of each document, and whether it and its host pass.

    Each document is tested against rules of its own. The failures are counted
    per host, and each host's rate is shrunk towards the rate of all hosts with
    a beta prior fitted to the hosts' own rates, so that a host with few
    documents isn't condemned by two bad ones. A host is poor if its odds of
    failing are surely over ``max_odds`` times those of all documents: its rate
    is taken at the lower end of what its number of documents leaves open. A
    document is kept if it passes the base rules (length, repetition) and its
    host isn't poor.

    ``host`` defaults to the column source; documents without one form a host
    of their own. Null and empty texts have no words and fail. Each input row
    gives one row, repeated rows too; other columns are left out.
    """
    measured = _measured(docs.select(
        "doc_id", F.coalesce((host if host is not None else F.col("source")).cast("string"), F.lit("")).alias("host"),
        plain_text().alias("text")))
    # Narrow rows, used twice: for the hosts' rates and for the verdicts.
    judged = settled(measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        "soft_failed": (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_words"))
        | ~F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(0)).between(*WORD_LENGTH),
    }))
    rates = host_rates(judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("base_failed") | F.col("soft_failed")).alias("n_failed")))
    poor = F.col("least_rate") * (1 - F.col("mean")) > max_odds * F.col("mean") * (1 - F.col("least_rate"))
    verdicts = rates.where(poor).select(F.reverse("host").alias("tsoh"), "rate")
    # Reversed, the key is dealt anew, so adaptive execution can split a host with very many documents.
    return (
        judged.join(verdicts, F.reverse(judged["host"]) == verdicts["tsoh"], "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & F.col("rate").isNull()).alias("kept"), "host", "soft_failed")
    )


def host_rates(hosts: DataFrame) -> DataFrame:
    """Add to hosts (n_docs, n_failed) the failure ``rate`` under an empirical beta prior.

    ``least_rate`` is that rate less DEVIATIONS standard deviations of the
    host's own posterior, and ``mean`` the rate of all documents.

    The prior's mean is the share of failures over all documents; its weight
    in documents comes from how much more the hosts' rates vary than chance
    alone would make them (method of moments, between 1 and 10,000).
    """
    n, failed = F.col("n_docs"), F.col("n_failed")
    total = hosts.agg(
        F.sum(n).alias("n"), F.sum(failed).alias("f"), F.count(F.lit(1)).alias("k"), F.sum(n * n).alias("nn"),
        F.sum(failed * failed / n).alias("ff"))
    mean = F.try_divide("f", "n")
    # Weighted between-host variance (as for a one-way layout), as a share of mean * (1 - mean).
    between = F.col("ff") - F.col("n") * mean * mean
    chance = mean * (1 - mean)
    spread = F.try_divide(between - (F.col("k") - 1) * chance, F.col("n") - F.try_divide("nn", "n") - F.col("k") + 1)
    share = F.least(F.greatest(F.coalesce(F.try_divide(spread, chance), F.lit(0.0)), F.lit(1 / 10_001)), F.lit(0.5))
    prior = total.select(F.coalesce(mean, F.lit(0.0)).alias("mean"), (1 / share - 1).alias("weight"))
    rate = F.col("rate")
    return hosts.join(F.broadcast(prior)).withColumn(
        "rate", (failed + F.col("mean") * F.col("weight")) / (n + F.col("weight"))).withColumn(
        "least_rate", rate - DEVIATIONS * F.sqrt(rate * (1 - rate) / (n + F.col("weight") + 1))).drop("weight")


def _measured(texts: DataFrame) -> DataFrame:
    text = F.col("text")
    without = lambda chars: F.length(F.translate(text, chars, ""))
    blank = lambda line: F.translate(line, SPACE_CHARS, "") == ""
    words = let(F.filter(F.split(text, SPACE + "+"), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n"), _n_repeat_words(words).cast("long").alias("repeated")))
    repeated_lines = let(F.filter(F.split(text, "\n"), lambda x: ~blank(x)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counts = F.struct(
        words.alias("words"), without(SPACE_CHARS).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"))
    return texts.select("doc_id", "host", F.inline(F.array(counts))).select(
        "doc_id", "host", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"))


def _n_repeat_words(words: Column) -> Column:
    """Words that stand in a three-word window which the text holds twice or more."""

    def in_windows(hashes: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(3)])
        return F.when(F.size(hashes) > 3, let(
            F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), window),
            # Most texts repeat no window; only the others need the places.
            lambda windows: F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(
                F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at")))), covered))))

    def covered(placed: Column) -> Column:
        same = lambda x, i: F.get(placed, i)["window"].eqNullSafe(x["window"])
        twice = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(*[x["at"] + k for k in range(3)])))))

    return F.coalesce(let(F.transform(words, lambda w: F.xxhash64(w)), in_windows), F.lit(0))
