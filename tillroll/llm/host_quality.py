"""Quality rules judged per host.

Simple measures of each text say which rules it fails.  Failures are summed
per host, and each host's failure rate is shrunk towards the corpus rate by a
beta prior fitted to the spread of all hosts, so that a host with few
documents isn't condemned by one of them.  The host's verdict then goes back
to its documents.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import SPACES, let, staged, with_lookup

LEAST_WORDS = 50
SYMBOLS = "[#*$%&|<>]"
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e6


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more: windows are
    sorted by hash, those equal to a neighbour are put back in text order,
    and each adds the words that the next one doesn't cover."""
    def covered(starts: Column) -> Column:
        return F.aggregate(F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                                      lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        n = F.size(windows)
        pairs = F.zip_with(F.slice(windows, 1, n - 1), F.slice(windows, 2, n - 1),
                           lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("at")))
    return F.when(F.size(words) > 3, let(let(F.sort_array(windows), repeated), covered)).otherwise(0).cast("long")


def measured(text: Column) -> Column:
    """A struct of the measures that the rules use; a null text has none of
    anything."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+", -1))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")
    return F.struct(of_words.alias("w"), of_lines.alias("l"), symbols.alias("n_symbols"))


def document_measures(docs: DataFrame, host: str) -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, any_failed) per document."""
    rows = docs.select("doc_id", F.col(host).alias("host"), measured(F.col("text")).alias("m")).select(
        "doc_id", "host", "m.w.*", "m.l.*", "m.n_symbols")
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    soft = ((10 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
            | ~mean_length.between(2, 15))
    return rows.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), (base | soft).alias("any_failed"))


def host_verdicts(measures: DataFrame, most_failing: float) -> DataFrame:
    """(host, host_rate, host_failed): the shrunk failure rate of each host.

    The prior's mean is the corpus rate; its strength is what a beta
    distribution needs to spread as hosts do beyond the noise of their
    sample sizes."""
    hosts = staged(measures.groupBy("host").agg(F.sum(F.col("any_failed").cast("long")).alias("failed"),
                                                F.count(F.lit(1)).alias("docs")), "hosts")
    failed, docs, squares, n = hosts.agg(F.sum("failed"), F.sum("docs"), F.sum(F.col("failed") ** 2 / F.col("docs")),
                                         F.count(F.lit(1))).first()
    mean = (failed / docs) if docs else 0.0
    noise = mean * (1 - mean)
    spread = (squares / docs - mean ** 2 - noise * (n - 1) / docs) if docs else 0.0
    strength = min(max(noise / spread - 1, WEAKEST_PRIOR), STRONGEST_PRIOR) if spread > 0 else STRONGEST_PRIOR
    rate = (F.col("failed") + mean * strength) / (F.col("docs") + strength)
    return hosts.select("host", rate.alias("host_rate"), (rate > most_failing).alias("host_failed"))


def judge_documents(docs: DataFrame, host: str = "source", most_failing: float = 0.5) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, host_rate) for every row of ``docs``.

    ``base_failed`` marks texts of under 50 words and those of which over half
    the words lie in repeated three-word windows.  These and three softer
    rules (symbols, repeated lines, word length) make up a host's failures.  A
    document is kept if it passes the base rules and its host's shrunk failure
    rate is at most ``most_failing``.  Documents without a host are judged as
    one host.  Repeated rows stay repeated; other columns are ignored.
    """
    measures = staged(document_measures(docs, host), "measures")
    hosts = host_verdicts(measures, most_failing)
    named = F.coalesce(F.concat(F.lit("="), F.col("host").cast("string")), F.lit("")).alias("_host")
    joined = with_lookup(measures.select("*", named), hosts.select(named, "host_rate", "host_failed"), "_host")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"), "host_rate")
