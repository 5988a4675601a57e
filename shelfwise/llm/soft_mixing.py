"""Mixing to target weights when documents belong to several domains in part.

1. A naive Bayes classifier, fitted on a labelled table, gives every document a
   probability for each domain. It looks at the shares of some groups of
   characters, in steps (a *profile*), so equal profiles have equal probabilities.
2. Every document gets a rate: how often it should occur in the mix. The rates
   are the nonnegative least-squares solution that brings the expected tokens of
   each domain to its target. Projected gradient steps find them: each rate
   moves against the errors of its document's domains, but never below zero.
   Documents with one profile share one rate, so the steps run over profiles.

One aggregation adds up the tokens of each domain under the present rates, and how
they respond to a change of rates. From these few numbers the errors of many steps
follow, so that the profiles take them all in one pass. Rates that reach zero or leave
it on the way make the later errors inexact: the next aggregation corrects them, and
if the fit got worse, the pass is repeated with fewer steps.

Only column expressions and aggregates touch the tables.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from math import log, sqrt
from string import ascii_lowercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import drop, keep, read

logger = logging.getLogger(__name__)

#: Groups of characters whose shares tell domains apart: symbols, capitals, sentence marks and letters of some languages.
GROUPS = ("#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".!?,", "äöüßÄÖÜ", "éèêçàÉÈÊÇÀ", "ñíóáúÑÍÓÁÚ", "wkyWKY", "0123456789")
#: Common characters of no group. Without them little of a text is left to count in.
UNGROUPED = "".join(c for c in ascii_lowercase + " \n" if c not in "".join(GROUPS))
#: Shares at which a profile's next step begins.
STEPS = (0.0, 0.002, 0.01, 0.03, 0.1, 0.3)
#: The fit is done when no rate would move by more than this share of the mean rate.
TOLERANCE = 1e-5
#: Gradient steps between two passes over the profiles, at most.
STEPS_AHEAD = 256
#: The passes end by themselves; this only guards against endless ones.
MOST_PASSES = 1_000
#: How strongly rates are drawn to the mean rate, against the domains' relative errors.
RIDGE = 1e-3


def profile(text: Column) -> Column:
    """The step of each character group's share in the text; zeros for an empty text."""
    length = F.greatest(F.length(text), F.lit(1))
    rest = F.translate(text, UNGROUPED, "")

    def step(group: str) -> Column:
        share = (F.length(rest) - F.length(F.translate(rest, group, ""))) / length
        return sum(((share > bound).cast("int") for bound in STEPS[1:]), (share > STEPS[0]).cast("int"))

    return F.array(*[step(group) for group in GROUPS])


def text_profile(text: Column) -> Column:
    """The profile of a text without the blanks around it. A null text counts as empty."""
    return profile(F.btrim(F.coalesce(text, F.lit(""))))


def profiles(docs: DataFrame) -> DataFrame:
    """doc_id, its number of words plus 1 for the document's end (``n_tokens``) and its ``profile``."""
    text = F.btrim(F.coalesce("text", F.lit("")))
    words = F.when(text == "", 0).otherwise(F.size(F.split(text, "\\s+")))
    return docs.select("doc_id", (words + 1).cast("long").alias("n_tokens"), text_profile(F.col("text")).alias("profile"))


@dataclass(frozen=True)
class DomainModel:
    """Log-probabilities of the domains and of each step of each group within them."""

    domains: tuple[str, ...]
    prior: tuple[float, ...]
    steps: tuple[tuple[tuple[float, ...], ...], ...]  # by group, step and domain

    def likelihoods(self, steps: Column) -> Column:
        """For each domain, in their order, a number in proportion to its probability."""
        total = F.array(*map(F.lit, self.prior))
        for j, table in enumerate(self.steps):
            found = F.get(F.array(*[F.array(*map(F.lit, row)) for row in table]), F.get(steps, F.lit(j)))
            total = F.zip_with(total, found, lambda a, b: a + b)
        return F.transform(total, F.exp)


def fit_domains(measured: DataFrame, labelled: DataFrame) -> DomainModel:
    """Fit on ``labelled`` (doc_id, domain), which names a few dozen domains at most.

    Without any labelled document all belong to one domain, ``unknown``.
    """
    known = measured.join(labelled.filter("domain is not null").select("doc_id", "domain"), "doc_id")
    counts = known.select("domain", F.posexplode("profile").alias("g", "step")).groupBy("domain", "g", "step").count().collect()
    if not counts:
        return DomainModel(("unknown",), (0.0,), (((0.0,),) * (len(STEPS) + 1),) * len(GROUPS))
    domains = tuple(sorted({r.domain for r in counts}))
    seen = {(r.domain, r.g, r.step): r["count"] for r in counts}
    sizes = [sum(n for (d, g, _), n in seen.items() if d == domain and g == 0) for domain in domains]
    table = tuple(
        tuple(
            tuple(log((seen.get((d, g, step), 0) + 0.5) / (n + 0.5 * (len(STEPS) + 1))) for d, n in zip(domains, sizes))
            for step in range(len(STEPS) + 1)
        )
        for g in range(len(GROUPS))
    )
    return DomainModel(domains, tuple(log(n / sum(sizes)) for n in sizes), table)


def fit_rates(measured: DataFrame, model: DomainModel, targets: dict[str, float], tokens: float | None = None) -> DataFrame:
    """A table of profiles with their domain probabilities and rates.

    ``targets`` weighs the domains; one that it doesn't name gets nothing, and
    one without any tokens is left out of the sum. ``tokens`` is the size of the
    mix. By default it is the least size at which no wanted domain has to lose
    tokens, so scarce domains repeat and nothing is thinned for want of room.
    What the best rates still leave between a domain and its target is logged.
    """
    cells = measured.groupBy("profile").agg(F.sum("n_tokens").alias("n_tokens"))
    cells = cells.withColumn("_likelihoods", model.likelihoods(F.col("profile")))
    total = F.aggregate("_likelihoods", F.lit(0.0), lambda a, b: a + b)
    cells = cells.withColumn("_total", total).select(
        "profile", "n_tokens", F.transform("_likelihoods", lambda x: x / F.col("_total")).alias("domains")
    )
    cells = keep(cells, "mixing_profiles")

    n, among = F.col("n_tokens"), range(len(model.domains))
    there = np.array([x or 0.0 for x in cells.agg(*[F.sum(n * F.get("domains", F.lit(d))) for d in among]).head()])
    everything = float(there.sum())
    weights = [max(0.0, targets.get(d, 0.0)) * (n > 0) for d, n in zip(model.domains, there)]
    if not everything or not sum(weights):
        return cells.withColumn("rate", F.lit(1.0))
    shares = [w / sum(weights) for w in weights]
    size = tokens if tokens is not None else max(float(n) / share for n, share in zip(there, shares) if share)
    even, wanted, scale = size / everything, np.array(shares) * size, np.maximum(there, 1e-9)
    rates = keep(cells.withColumn("rate", F.lit(even)).withColumn("moved", F.lit(0.0)), "mixing_rates", instead_of=cells)
    found, _ = responses(rates, even)
    ahead = STEPS_AHEAD
    for _ in range(MOST_PASSES):
        steps = steps_ahead(found, wanted, scale, even, ahead)
        tried = keep(take_steps(rates, steps, even), "mixing_rates")
        next_found, moved = responses(tried, even)
        if moved <= TOLERANCE * even:
            drop(tried)
            break
        if ahead > 1 and misfit(next_found, wanted, scale, even) > misfit(found, wanted, scale, even):
            drop(tried)  # too many rates reached zero, or left it, on the way
            ahead = max(1, ahead // 4)
            continue
        drop(rates)
        rates, found, ahead = tried, next_found, min(STEPS_AHEAD, 2 * ahead)
    for domain, tokens_now, target in zip(model.domains, totals(found, even), wanted):
        logger.info("%s: %.0f tokens in the mix, %.0f wanted", domain, tokens_now, target)
    return rates.drop("moved")


def responses(rates: DataFrame, even: float) -> tuple[np.ndarray, float]:
    """What the driver needs to know of all profiles, and the largest ``moved``.

    The first is a square table over the domains, the distance from the mean rate
    and 1: for each two of them, their products summed over the tokens whose rate
    isn't zero. So it also says how the domains' tokens respond to each step.
    """
    values = F.concat("domains", F.array(F.col("rate") - even, F.lit(1.0)))
    n = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
    rows = rates.select(n.alias("n"), "moved", values.alias("values")).select("*", F.posexplode("values").alias("i", "x"))
    rows = rows.select("n", "moved", "i", "x", F.posexplode("values").alias("j", "y"))
    sums = rows.groupBy("i", "j").agg(F.sum(F.col("n") * F.col("x") * F.col("y")).alias("sum"), F.max("moved").alias("moved")).collect()
    table = np.zeros((max(r.i for r in sums) + 1,) * 2)
    for r in sums:
        table[r.i, r.j] = r.sum
    return table, max(r.moved for r in sums)


def totals(found: np.ndarray, even: float) -> np.ndarray:
    """The tokens of each domain under the present rates."""
    return even * found[:-2, -1] + found[:-2, -2]


def misfit(found: np.ndarray, wanted: np.ndarray, scale: np.ndarray, even: float) -> float:
    """What the fit makes small: the domains' squared errors, and the squared distances from the mean rate."""
    at_zero = scale.sum() - found[-1, -1]
    return float(((totals(found, even) - wanted) ** 2 / scale).sum() + RIDGE * (found[-2, -2] + at_zero * even**2))


def steps_ahead(found: np.ndarray, wanted: np.ndarray, scale: np.ndarray, even: float, most: int) -> list[list[float]]:
    """The next gradient steps: for each, the errors of all domains, and at the end the momentum.

    The errors of the first are exact, those of the others hold as long as the same rates are zero.
    """
    there, products = found[:-2, -1], found[:-1, :-1]
    # a rate's distance from the mean, as weights of its domain probabilities and of its present distance
    now = ahead = np.eye(len(products))[-1]
    weight, steps = 1.0, []
    while len(steps) < most:
        errors = (even * there + products[:-1] @ ahead - wanted) / scale
        new = (ahead - np.append(errors, 0.0)) / (1 + RIDGE)  # no curvature exceeds 1 + RIDGE
        back, onward = ahead - new, new - now
        before = 1.0 if back @ products @ onward > 0 else weight  # the momentum led astray: start it anew
        weight = (1 + sqrt(1 + 4 * before**2)) / 2
        steps.append([*errors.tolist(), (before - 1) / weight])
        now, ahead = new, new + steps[-1][-1] * onward
        if back @ products @ back <= (TOLERANCE * even / 1000) ** 2 * found[-1, -1]:
            break
    return steps


def take_steps(rates: DataFrame, steps: list[list[float]], even: float) -> DataFrame:
    """The rates after these steps, none of which goes below zero. ``moved`` is how far the first one alone would go."""

    def moved_to(ahead: Column, step: Column) -> Column:
        pull = F.aggregate(F.zip_with("domains", F.slice(step, 1, F.size("domains")), lambda p, e: p * e), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), ahead - (pull + RIDGE * (ahead - even)) / (1 + RIDGE))

    def move(s: Column, step: Column) -> Column:
        new = moved_to(s["ahead"], step)
        return F.struct(new.alias("rate"), (new + F.element_at(step, -1) * (new - s["rate"])).alias("ahead"))

    applied = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    start = F.struct(F.col("rate"), F.col("rate").alias("ahead"))
    return rates.select(
        "profile", "n_tokens", "domains", F.aggregate(applied, start, move)["rate"].alias("rate"),
        F.abs(moved_to(F.col("rate"), F.element_at(applied, 1)) - F.col("rate")).alias("moved"),
    )


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Per document its tokens, its likeliest domain with all probabilities, and its rate in the mix."""
    measured = keep(profiles(docs), "mixing_documents")
    model = fit_domains(measured, labelled)
    rates = fit_rates(measured, model, targets).drop("n_tokens")
    names = F.array(*map(F.lit, model.domains))
    likeliest = F.get(names, F.array_position("domains", F.array_max("domains")).cast("int") - 1)
    return measured.join(rates, "profile").select(
        "doc_id", "n_tokens", likeliest.alias("domain"), F.map_from_arrays(names, "domains").alias("domains"), "rate"
    )


#: The mix of languages in good texts; poor texts of any language are not wanted.
LANGUAGE_MIX = {"en good": 0.55, "de good": 0.17, "fr good": 0.17, "es good": 0.11}


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: its language, and good or poor."""
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return docs.select("doc_id", "lang").join(labels.select("doc_id", "quality"), "doc_id").select(
        "doc_id", F.concat("lang", F.lit(" "), quality).alias("domain")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rates that bring the documents to the wanted mix of languages in good texts."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    return mixing_rates(docs, labelled_domains(docs, read(spark, data_dir, "labels")), LANGUAGE_MIX)
