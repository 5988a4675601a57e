"""Quality rules as votes whose accuracies are learned without labels.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). Expectation-maximisation over the counts of vote patterns
estimates how common good texts are and how often each rule is right on good and
on bad ones; a rule that misses most bad texts may still be sure when it objects.
The posterior probability of a good text then weighs all votes.

Only column expressions and aggregates are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep, read

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window that counts as repeated if it occurs twice.
WINDOW = 8
RULES = ("symbols", "symbol_share", "repeats", "lines", "word_length", "stops", "capitals", "variety")
EM_STEPS = 12


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``_measured`` with the counts that the rules look at. A null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(body, F.lit(BLANKS))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    table = docs.withColumns({"_words": words, "_lines": lines})
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
    )
    none = F.array().cast("array<bigint>")
    table = table.withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows).otherwise(none))
    # most texts repeat no window; only the others are sorted
    placed = F.transform("_windows", lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    table = table.withColumn("_placed", F.when(repeats, F.array_sort(placed)))

    def repeated(window: Column, i: Column) -> Column:
        neighbours = [F.get("_placed", i - 1)["hash"], F.get("_placed", i + 1)["hash"]]
        return window["hash"].eqNullSafe(neighbours[0]) | window["hash"].eqNullSafe(neighbours[1])

    starts = F.array_sort(F.transform(F.filter("_placed", repeated), lambda window: window["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["total"] + at + WINDOW - F.greatest(seen["end"], at)).alias("total"), (at + WINDOW).alias("end")
        ),
        lambda seen: seen["total"],
    )
    measured = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        (F.length(body) - _count(body, BLANKS)).cast("long").alias("word_chars"),
        _count(body, SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        _count(body, ".!?").alias("n_stops"),
        _count(body, CAPITALS).alias("n_capitals"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
    )
    # as the output of a generator the struct is made once, also where a filter on it follows
    return table.withColumn("_measured", F.explode(F.array(measured))).drop("_words", "_lines", "_windows", "_placed")


def base_failed(m: Column) -> Column:
    """Too short, or too much of it repeated: no vote can save such a text."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def votes(m: Column) -> Column:
    """The votes of all rules, in the order of ``RULES``."""
    words = F.greatest(m["n_words"], F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    length, stops = m["word_chars"] / words, m["n_stops"] / words
    capitals = m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1))
    return F.array(
        vote(m["n_symbols"] < 0.02 * words, m["n_symbols"] > 0.1 * words),
        vote(m["n_symbols"] < 0.01 * m["word_chars"], m["n_symbols"] > 0.03 * m["word_chars"]),
        vote(m["n_repeat_words"] < 0.1 * words, m["n_repeat_words"] > 0.25 * words),
        vote(m["n_dup_lines"] <= 0.1 * m["n_lines"], m["n_dup_lines"] > 0.3 * m["n_lines"]),
        vote((length >= 3) & (length <= 10), (length < 2) | (length > 15)),
        vote((stops >= 0.01) & (stops <= 0.3), stops > 0.6),
        vote(capitals < 0.2, capitals > 0.5),
        # a long text reuses its words: beyond 1,000 the distinct ones need to grow only with the root of its length
        vote(m["n_distinct"] > 0.4 * words, m["n_distinct"] < 0.25 * F.least(words, F.sqrt(1000 * words))),
    )


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how often each rule's votes are right on good and on bad texts."""

    good: float = 0.85
    right_on_good: tuple[float, ...] = (0.95,) * len(RULES)
    right_on_bad: tuple[float, ...] = (0.4,) * len(RULES)

    def posterior(self, cast: Column) -> Column:
        """The probability of a good text, given its votes."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for j, (g, b) in enumerate(zip(self.right_on_good, self.right_on_bad)):
            vote = F.get(cast, F.lit(j))
            odds = odds + F.when(vote == 1, log(g / (1 - b))).when(vote == -1, log((1 - g) / b)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(cast: DataFrame, column: str = "votes") -> VoteModel:
    """Estimate the model from a table of votes.

    There are at most 3 to the power of the number of rules patterns, whatever
    the number of texts. Good is the side on which most votes are good. A rule
    without votes and an empty table leave the starting values.
    """
    patterns = keep(cast.groupBy(column).agg(F.count("*").alias("n")), "vote_patterns")
    votes_of = [F.get(column, F.lit(j)) for j in range(len(RULES))]
    model = VoteModel()
    for _ in range(EM_STEPS):
        weighed = patterns.withColumn("good", F.col("n") * model.posterior(F.col(column)))
        good, bad = F.col("good"), F.col("n") - F.col("good")
        shares = [F.sum(F.when(v == 1, good).otherwise(0.0)) / F.sum(F.when(v != 0, good)) for v in votes_of]
        shares += [F.sum(F.when(v == -1, bad).otherwise(0.0)) / F.sum(F.when(v != 0, bad)) for v in votes_of]
        share, *right = weighed.agg(F.sum(good) / F.sum("n"), *shares).head()
        if share is None:
            break
        before = (*model.right_on_good, *model.right_on_bad)
        right = [old if new is None else new for new, old in zip(right, before)]
        settled = max(abs(new - old) for new, old in zip(right, before)) < 1e-3
        model = VoteModel(
            min(max(share, 0.5), 0.999),
            tuple(min(max(a, 0.5), 0.9999) for a in right[: len(RULES)]),
            tuple(min(max(a, 0.01), 0.99) for a in right[len(RULES) :]),
        )
        if settled:
            break
    return model


def verdict(model: VoteModel, measured: Column, least: float = 0.5) -> Column:
    """Whether to keep a text."""
    return ~base_failed(measured) & (model.posterior(votes(measured)) >= least)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts, the base check and the verdict for every document."""
    m = F.col("_measured")
    table = measure(read(spark, data_dir, "documents", "doc_id", "text")).select("doc_id", "_measured", votes(m).alias("votes"))
    table = keep(table, "judge_documents")
    model = fit_votes(table.filter(~base_failed(m)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return table.select(
        "doc_id",
        *[m[name].alias(name) for name in names],
        base_failed(m).alias("base_failed"),
        verdict(model, m).alias("kept"),
        model.posterior(F.col("votes")).alias("quality"),
    )
