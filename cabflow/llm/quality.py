"""Quality rules for documents, with a verdict on each host.

Every document is measured on its whole text.  Two base rules reject a
document on its own.  Three further rules are weaker signs; they count per
host, and the share of a host's documents that break any rule is shrunk
towards the corpus with a beta prior fitted to all hosts, so that a host of
two documents is not judged on two documents alone.  Documents of a host
whose shrunk share is too high have to pass every rule; a clean document
stays, whatever its host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text import BLANK, whole, words, written

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; percentages are of the number of words or lines."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbol_pct: int = 10
    max_dup_line_pct: int = 30
    max_word_chars: int = 15
    max_host_rate: float = 0.5


def repeated_window_words(tokens: str) -> Column:
    """Words that lie in a window of three words which the array holds twice or more.

    The windows' hashes are sorted with their positions, so equal windows are
    neighbours, and the positions of repeated ones are then counted without
    counting an overlap twice.  The work is n log n in the length of the text.
    """
    t = F.col(tokens)
    windows = F.transform(
        F.slice(t, F.lit(1), F.greatest(F.size(t) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(t, i + 1), F.get(t, i + 2)).alias("h"), i.alias("i")),
    )

    def starts(ordered: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ordered, i - 1)["h"])
            return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, b: a + b)

    return _with(_with(F.sort_array(windows), starts), covered)


def _with(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def measure(docs: DataFrame, text: str, host: str, carry: list[str]) -> DataFrame:
    """The measures of each row's whole text beside ``doc`` (the carried columns) and ``host``."""
    base = docs.select(F.struct(*[docs[c] for c in carry]).alias("doc"), docs[host].alias("host"), whole(docs[text]).alias("text"))
    cut = base.withColumn("tokens", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return cut.select(
        "doc",
        "host",
        F.size("tokens").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", f"{BLANK}+", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        _with(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        repeated_window_words("tokens").alias("n_repeat_words"),
    ).select(
        "doc", "host", "n_words", "word_chars", "n_symbols", "n_repeat_words",
        F.col("lines.n").cast("bigint").alias("n_lines"), F.col("lines.dup").cast("bigint").alias("n_dup_lines"),
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta parameters that match the mean and spread of the hosts' failure rates.

    One row is fetched.  Without any spread to learn from, the prior weighs
    as much as two documents.
    """
    rate = F.col("failed") / F.col("docs")
    row = hosts.agg(F.sum("failed"), F.sum("docs"), F.var_samp(rate), F.avg(1 / F.col("docs"))).first()
    if not row or not row[1]:
        return 1.0, 1.0
    mean = min(max(row[0] / row[1], 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    between = (row[2] or 0.0) - spread * row[3]
    weight = min(max(spread / between - 1, 2.0), 1000.0) if between > 0 else 2.0 if row[2] is None else 1000.0
    return mean * weight, (1 - mean) * weight


def judge(docs: DataFrame, text: str = "text", host: str = "source", carry: list[str] | None = None, rules: Rules = Rules()) -> DataFrame:
    """Each row's measures, its host's shrunk failure rate and the verdict ``kept``.

    ``doc`` holds the carried columns (all by default), so no input name can
    clash with a measure.  A NULL text is an empty one and fails; rows whose
    host is NULL form one host; repeated rows are judged alike; an empty
    table gives an empty result.  A host may hold any share of the rows: its
    failures are summed before the shuffle.
    """
    n = F.col("n_words")
    measured = measure(docs, text, host, carry or docs.columns)
    base = (n < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_pct * n)
    weak = (
        (100 * F.col("n_symbols") > rules.max_symbol_pct * n)
        | (100 * F.col("n_dup_lines") > rules.max_dup_line_pct * F.col("n_lines"))
        | (F.col("word_chars") > rules.max_word_chars * n)
    )
    flagged = written(measured.withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | weak), "quality")
    hosts = flagged.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("bigint")).alias("failed"))
    a, b = beta_prior(hosts)
    verdicts = hosts.select(F.col("host").alias("of"), ((F.col("failed") + a) / (F.col("docs") + a + b)).alias("host_failure_rate"))
    # Written first: Spark then knows its size and, where that is small, need not shuffle the documents.
    verdicts = written(verdicts, "host-verdicts")
    joined = flagged.join(verdicts, F.col("host").eqNullSafe(F.col("of")))
    return joined.select(
        "doc", *MEASURES, "base_failed", "host_failure_rate",
        (~F.col("base_failed") & ~(F.col("failed") & (F.col("host_failure_rate") > rules.max_host_rate))).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """The rows that pass, with the columns they came with."""
    return judge(docs, text, host, rules=rules).where("kept").select("doc.*")
