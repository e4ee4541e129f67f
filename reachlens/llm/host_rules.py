"""Quality rules whose strictness depends on the host a document comes from.

Every document is measured by plain column expressions.  Rule failures are then counted
per host and the failure rates shrunk towards the corpus with a beta prior estimated from
all hosts, so a host with three documents isn't judged by one of them.  A rule that a
host's documents break regularly is enforced there; elsewhere a single breach is taken as
an accident and the document stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import documents, staged, without

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# shrunk failure rate from which a rule is enforced on a host
ENFORCED_FROM = 0.02
# prior strength when all hosts fail at one and the same rate
MAX_PRIOR_DOCUMENTS = 10_000.0

_SPACE = r"\x20\x09-\x0D"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array."""

    def in_repeated(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

        def starts(rows: Column) -> Column:
            same = lambda row, at: F.get(rows, at)["key"].eqNullSafe(row["key"])
            repeated = F.filter(rows, lambda row, at: same(row, at - 1) | same(row, at + 1))
            return F.sort_array(F.transform(repeated, lambda row: row["at"]))

        start = F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last"))
        step = lambda done, at: F.struct(
            (done["covered"] + F.least(F.lit(3), at - done["last"])).alias("covered"), at.alias("last")
        )
        counted = F.aggregate(_let(placed, starts), start, step, lambda done: done["covered"])
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), counted).otherwise(0)

    def keys(words: Column) -> Column:
        firsts = F.slice(words, F.lit(1), F.size(words) - 2)
        return F.transform(firsts, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))

    return F.when(F.size(words) < 4, 0).otherwise(_let(_let(words, keys), in_repeated))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of every whole text: ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a word, and those
    equal to an earlier one) and ``n_repeat_words``; a null text has none of them."""
    text = F.coalesce("text", F.lit(""))
    only = lambda pattern: F.char_length(F.regexp_replace(text, f"[^{pattern}]+", ""))
    words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    found = _let(words, lambda words: F.struct(F.size(words).alias("words"), _repeated_words(words).alias("repeated")))
    unique = _let(lines, lambda lines: F.struct(F.size(lines).alias("all"), F.size(F.array_distinct(lines)).alias("distinct")))
    return (
        without(docs, *MEASURES, "n_lines", "__words", "__lines")
        .withColumns({"__words": found, "__lines": unique})
        .withColumns(
            {
                "n_words": F.col("__words.words").cast("long"),
                "word_chars": (F.char_length(text) - only(_SPACE)).cast("long"),
                "n_symbols": only(r"#*$%&|<>").cast("long"),
                "n_lines": F.col("__lines.all").cast("long"),
                "n_dup_lines": (F.col("__lines.all") - F.col("__lines.distinct")).cast("long"),
                "n_repeat_words": F.col("__words.repeated").cast("long"),
            }
        )
        .drop("__words", "__lines")
    )


def _rules() -> dict[str, Column]:
    """Rules that depend on the host; a document breaks one where it is true."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "symbols": F.col("n_symbols") * 5 > n,
        "dup_lines": F.col("n_dup_lines") * 10 > F.col("n_lines") * 3,
        "word_length": (chars < n * 2) | (chars > n * 15),
    }


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Failure rate of each rule per host, shrunk with a beta prior fitted to all hosts."""
    rules = _rules()
    counts = measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(broken, 1)).alias(rule) for rule, broken in rules.items()]
    )
    counts = staged(counts, "host-failures")
    rate = {rule: F.col(rule) / F.col("n") for rule in rules}
    fitted = counts.agg(
        *[F.avg(rate[rule]).alias(f"mean_{rule}") for rule in rules],
        *[F.coalesce(F.var_pop(rate[rule]), F.lit(0.0)).alias(f"spread_{rule}") for rule in rules],
    ).first()
    shrunk = {}
    for rule in rules:
        mean, spread = fitted[f"mean_{rule}"] or 0.0, fitted[f"spread_{rule}"]
        # method of moments: a beta distribution of this mean and variance
        strength = min(MAX_PRIOR_DOCUMENTS, max(1.0, mean * (1 - mean) / spread - 1)) if spread else MAX_PRIOR_DOCUMENTS
        shrunk[f"rate_{rule}"] = (F.col(rule) + mean * strength) / (F.col("n") + strength)
    return counts.select(host, *[value.alias(name) for name, value in shrunk.items()])


def apply_host_rules(docs: DataFrame, host: str = "source", enforced_from: float = ENFORCED_FROM) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``, one row per row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word
    windows.  Other documents are kept unless they break a rule that is enforced on their
    host.  Documents without a host are judged together.  Null and empty texts fail.
    Returns ``doc_id``, the host, the measures and the verdicts; other columns are left out.
    """
    n = F.col("n_words")
    measured = staged(measure(docs.select("doc_id", F.col(host).alias("host"), "text")).drop("text"), "measured-documents")
    rates = host_rates(measured, "host").withColumnRenamed("host", "judged_host")
    broken = [rule & (F.col(f"rate_{name}") >= enforced_from) for name, rule in _rules().items()]
    base_failed = (n < MIN_WORDS) | (F.col("n_repeat_words") * 100 > n * MAX_REPEATED_PERCENT)
    return (
        measured.join(rates, F.col("host").eqNullSafe(F.col("judged_host")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~reduce(lambda a, b: a | b, broken))
        .select("doc_id", "host", *MEASURES, "base_failed", "kept")
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's measures and whether the rules of its source keep it."""
    return apply_host_rules(documents(spark, input_dir))
