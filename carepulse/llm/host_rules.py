"""Text rules per document, and verdicts on hosts whose documents mostly fail them.

Every text is measured (words, symbols, repeated lines and phrases).  A text
that is too short or mostly repeats itself fails.  Failures are counted per
host, and each host's failure rate is shrunk towards the rate of all hosts
by a beta prior fitted to the hosts themselves, so that a host with three
documents is not judged like one with a million.  A host whose shrunk rate
is above ``MAX_HOST_FAILURE_RATE`` loses its other documents too.

Only built-in Spark functions run here.  Per host only two counts are
shuffled, whatever its share of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import free_name, stored, table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.8

_SPACE = r"[\\x20\\x09-\\x0D]+"

# Start positions (from 1) of the three-word windows that may occur twice:
# a window's hash fills the upper half of a long, its position the lower
# half, and sorted neighbours with equal upper halves are kept.
_HASHED = """
    sort_array(transform(sequence(1, size(words) - 2), i ->
        (xxhash64(words[i - 1], words[i], words[i + 1]) & -4294967296L) | i))
"""
_CANDIDATES = """
    filter(hashed, (x, j) ->
        coalesce(shiftright(x, 32) = shiftright(get(hashed, j - 1), 32), false)
        or coalesce(shiftright(x, 32) = shiftright(get(hashed, j + 1), 32), false))
"""
# The candidates' texts, sorted, so that truly equal windows are neighbours.
_WINDOWS = """
    sort_array(transform(candidates, x -> struct(
        concat_ws(' ', slice(words, int(x & 4294967295L), 3)) as text,
        int(x & 4294967295L) as start)))
"""
_REPEATED = """
    sort_array(transform(
        filter(windows, (x, j) ->
            coalesce(x.text = get(windows, j - 1).text, false)
            or coalesce(x.text = get(windows, j + 1).text, false)),
        x -> x.start))
"""
# Words under the repeated windows: each adds three, less what the next covers.
_COVERED = """
    aggregate(transform(starts, (s, j) -> least(3, coalesce(get(starts, j + 1) - s, 3))),
              0L, (total, x) -> total + x)
"""


def measure_texts(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add the struct column ``into`` with a text's counts and ``base_failed``.

    ``n_words`` counts runs without ASCII white space, ``word_chars`` their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines that have a word and equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows found at least twice.
    A null text counts as empty, and an empty one fails.  A column already
    named ``into`` is replaced; all other columns are kept.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]
    row = docs.select(
        F.struct(*kept).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
    )
    row = row.withColumn("words", F.expr(f"array_remove(split(text, '{_SPACE}'), '')"))
    row = row.withColumn("lines", F.expr(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
    row = row.select(
        "row",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.expr("regexp_count(text, '[#*$%&|<>]')").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"if(size(words) > 3, {_HASHED}, array())").alias("hashed"),
    )
    row = row.withColumn("candidates", F.expr(_CANDIDATES))
    row = row.withColumn("windows", F.expr(_WINDOWS))
    row = row.withColumn("starts", F.expr(_REPEATED))
    row = row.withColumn("n_repeat_words", F.expr(_COVERED))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return row.select("row.*", F.struct(*counts, failed.alias("base_failed")).alias(into))


def host_failure_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Per non-null host: documents, failures and the shrunk failure rate.

    ``judged`` is read twice.  The prior's mean is the failure rate of all
    documents with a host; its strength comes from how far the hosts' rates
    differ beyond chance.  Hosts that do not differ get the common rate.
    """
    hosts = (
        judged.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.count_if(F.col(failed)).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    # One row, whatever the number of hosts.
    total = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("n_docs").alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_failed") * rate).alias("squares"),
    ).first()
    mean = (total.failed or 0) / (total.docs or 1)
    within = mean * (1 - mean)
    spread = (total.squares or 0) / (total.docs or 1) - mean * mean
    # Chance alone gives the rates this spread.
    chance = within * total.hosts / (total.docs or 1)
    strength = within / max(spread - chance, 1e-6) if within else 1.0
    return hosts.withColumn(
        "failure_rate", (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength)
    )


def with_host_verdicts(
    measured: DataFrame,
    host: str = "source",
    measures: str = "measures",
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Add ``host_failure_rate`` and ``kept`` to the struct ``measures``.

    A document is kept if it passes the text rules and its host is not
    rejected.  One without a host is judged by its text alone.
    """
    base = measured.select(
        F.col(f"`{host}`").alias("host"), F.col(f"`{measures}`.base_failed").alias("failed")
    )
    rates = host_failure_rates(base, "host", "failed").select(
        F.col("host").alias(free_name(measured, "host_of_rate")),
        F.col("failure_rate").alias(free_name(measured, "rate_of_host")),
    )
    # Once stored, the rates of a bounded number of hosts are seen to be small and
    # are broadcast, so that the documents of a popular host stay where they are.
    rates = stored(rates, "host-rates")
    name, rate = rates.columns
    passed = F.coalesce(F.col(rate), F.lit(0.0)) <= max_host_failure_rate
    return (
        measured.join(rates, F.col(f"`{host}`") == F.col(name), "left")
        .withColumn(
            measures,
            F.col(f"`{measures}`")
            .withField("host_failure_rate", F.col(rate))
            .withField("kept", ~F.col(f"`{measures}`.base_failed") & passed),
        )
        .drop(name, rate)
    )


def keep_sound_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents kept by the text and host rules, with their own columns."""
    into = free_name(docs, "measures")
    measured = stored(measure_texts(docs, text, into), "host-rules")
    judged = with_host_verdicts(measured, host, into)
    return judged.filter(F.col(f"{into}.kept")).drop(into)


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, text verdict and final verdict for every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "source", "text")
    measured = stored(measure_texts(docs).drop("text"), "host-rules")
    return with_host_verdicts(measured).select("doc_id", "measures.*")
