"""Mixing a corpus to target weights when no document belongs to one domain alone.

A classifier, trained on a labelled table, gives each document a probability
for every domain. Its tokens count towards the domains in those shares. Rates
(how often each document is used) are then fitted so that the expected tokens
of every domain match their targets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow.session import stored

DOMAINS = ("good", "poor", "toxic")
SIGNS = b"#*$%&|<>!"
CAPITALS = bytes(range(65, 91))
#: Turns ASCII punctuation into spaces.
SIGNS_TO_SPACE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def label_domain() -> Column:
    """The domain's position in ``DOMAINS`` for a row of ``labels(quality, toxic)``; null if unknown."""
    return F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)


def text_words(text: str | None) -> tuple[int, set[bytes]]:
    """How many words a text has, and which, with marks for how much of it is signs and capitals."""
    raw = (text or "").encode()
    words = raw.lower().translate(SIGNS_TO_SPACE).split()
    found = {*words}
    if raw:
        for mark, chars in ((b"#signs", SIGNS), (b"#capitals", CAPITALS)):
            if level := min(5, 20 * (len(raw) - len(raw.translate(None, chars))) // len(raw)):
                found.add(mark + b"%d" % level)
    return len(words), found


@dataclass
class DomainModel:
    """Logistic regression on which words a text holds; the last row of ``weights`` stands for any text."""

    index: dict[bytes, int]
    weights: np.ndarray

    def shares(self, words: set[bytes]) -> np.ndarray:
        rows = [self.index[w] for w in words if w in self.index]
        score = self.weights[rows].sum(axis=0) + self.weights[-1]
        score = np.exp(score - score.max())
        return score / score.sum()

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """``docs`` inside the column ``doc``, with ``mass`` (words) and ``shares`` by domain."""

        @F.pandas_udf("mass double, shares array<double>")
        def of(texts: pd.Series) -> pd.DataFrame:
            found = [text_words(t) for t in texts]
            return pd.DataFrame({"mass": [float(n) for n, _ in found], "shares": [self.shares(words) for _, words in found]})

        return docs.select(F.struct("*").alias("doc"), of("text").alias("found")).select("doc", "found.*")


def fit_sparse(rows: list[np.ndarray], labels: np.ndarray, width: int, penalty: float = 5e-4, steps: int = 300) -> np.ndarray:
    """Weights of a multinomial logistic regression that uses few words.

    Accelerated proximal gradient descent on the likelihood with an absolute
    penalty. ``rows`` lists the columns that are 1; the last column always is,
    and carries no penalty.
    """
    columns = np.concatenate([np.append(r, width) for r in rows]).astype(np.int64)
    sizes = np.array([len(r) + 1 for r in rows])
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(rows)), sizes)
    truth = np.eye(len(DOMAINS))[labels]

    def across(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[columns], starts)

    def down(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(columns, v[owner], width + 1) for v in values.T], axis=1)

    # The largest curvature, by power iteration.
    probe = np.ones((width + 1, 1))
    for _ in range(12):
        probe = down(across(probe))
        top = np.linalg.norm(probe)
        probe /= top
    rate = 1.8 * len(rows) / top
    weights = ahead = np.zeros((width + 1, len(DOMAINS)))
    for step in range(steps):
        score = across(ahead)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        moved = ahead - rate * down(score / score.sum(axis=1, keepdims=True) - truth) / len(rows)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(0, np.abs(moved[:-1]) - rate * penalty)
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    return weights


def train_domain_model(docs: DataFrame, labels: DataFrame, sample_docs: int = 8000, min_docs: int = 5) -> DomainModel:
    """Fits the classifier on at most ``sample_docs`` labelled documents, the same ones in every run.

    It uses words that ``min_docs`` of them hold. Labels with nulls are left
    out. A domain without labels gets next to no share; without any labels all
    domains get equal ones.
    """
    known = labels.select("doc_id", label_domain().alias("label")).dropna().dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([[*text_words(t)[1]] for t in texts], dtype=object)

    held = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", words("text").alias("words"))
    held = stored(held, "labelled")
    common = held.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_docs)
    index = {bytes(r.word): k for k, r in enumerate(common.select("word").orderBy("word").collect())}

    @F.pandas_udf("array<int>")
    def columns(lists: pd.Series) -> pd.Series:
        return pd.Series([[index[w] for w in words if w in index] for words in lists], dtype=object)

    rows = held.select("label", columns("words").alias("columns")).toPandas()
    if rows.empty:
        return DomainModel({}, np.zeros((1, len(DOMAINS))))
    return DomainModel(index, fit_sparse([np.asarray(r, np.int64) for r in rows["columns"]], rows["label"].to_numpy(int), len(index)))


@dataclass
class MixPlan:
    """Fitted rates: a document's rate follows from its domain shares alone."""

    wanted: list[int]
    targets: list[float]
    reached: list[float]
    #: The steps that led to the rates: how much each lowers a document of one wanted domain alone.
    steps: list[np.ndarray]

    def kept(self, shares: str = "shares") -> Column:
        """Whether no domain without a target is likelier than all that have one."""
        best = lambda domains: F.array_max(F.array(*(F.col(shares)[k] for k in domains)))
        others = [k for k in range(len(DOMAINS)) if k not in self.wanted]
        return best(self.wanted) >= best(others) if others else F.lit(True)

    def parts(self, shares: str = "shares") -> Column:
        """The shares of the wanted domains, given that the document belongs to one of them."""
        own = F.array(*(F.col(shares)[k] for k in self.wanted))
        whole = F.aggregate(own, F.lit(0.0), lambda total, share: total + share)
        return F.transform(own, lambda share: share / whole)

    def rates(self, parts: str | Column) -> Column:
        """``rate`` of documents with these parts, and ``ahead``, where the next gradient is taken."""
        steps = self.steps

        @F.pandas_udf("rate double, ahead double")
        def of(rows: pd.Series) -> pd.DataFrame:
            shares = np.stack(rows) if len(rows) else np.zeros((0, 1))
            rate = ahead = np.ones(len(rows))
            for number, step in enumerate(steps):
                moved = np.maximum(0, ahead - shares @ step)
                ahead = moved + number / (number + 3) * (moved - rate)
                rate = moved
            return pd.DataFrame({"rate": rate, "ahead": ahead})

        return of(parts)

    def rate(self, shares: str = "shares") -> Column:
        """The rate of a document with these shares."""
        rate = self.rates(self.parts(shares))["rate"] if self.steps else F.lit(1.0)
        return F.when(self.kept(shares), rate).otherwise(0.0)


def fit_rates(
    posteriors: DataFrame, weights: dict[str, float], max_steps: int = 200, tolerance: float = 1e-3, at_most: tuple[str, ...] = ()
) -> MixPlan:
    """Rates of zero or more with which every domain meets its target.

    ``weights`` are the domains' target shares of all tokens. The total is set
    so that the domain with the largest weight keeps the tokens it has. Every
    document has some probability for every domain, so a target of zero cannot
    be met in expectation. Documents that most likely belong to such a domain
    get the rate 0, and the others are taken to belong to the remaining ones.
    A domain in ``at_most`` that has fewer tokens than its target keeps what it has.

    Projected gradient descent on the squared errors of the domain totals, from
    rates of 1: each step lowers a document's rate by the errors of its domains
    and cuts it off at zero. A domain's error is scaled by its tokens in documents
    that are still used, so rare domains move as fast as large ones. Each step
    sums over all documents, and only the sums reach the driver. Raises
    ``ValueError`` if a domain misses its target by more than ``tolerance`` of
    that target.
    """
    wanted = [k for k, d in enumerate(DOMAINS) if weights.get(d, 0.0) > 0]
    plan = MixPlan(wanted, [], [], [])
    kept = posteriors.filter(plan.kept()).select("mass", plan.parts().alias("parts"))

    def sums(*columns: Column) -> np.ndarray:
        """The tokens of each domain, for each column of rates."""
        rated = kept.select("mass", "parts", *(c.alias(f"r{n}") for n, c in enumerate(columns)))
        terms = [F.sum(F.col("mass") * F.col(f"r{n}") * F.col("parts")[k]).alias(f"t{n}_{k}") for n in range(len(columns)) for k in range(len(wanted))]
        return np.array([x or 0.0 for x in rated.agg(*terms).first()]).reshape(len(columns), -1)

    (held,) = sums(F.lit(1.0))
    shares = np.array([weights[DOMAINS[k]] for k in wanted])
    targets = shares * held[shares.argmax()] / shares.max()
    targets = np.where([DOMAINS[k] in at_most for k in wanted], np.minimum(targets, held), targets)
    reached = ahead = live = held
    while (abs(reached - targets) > tolerance * targets).any() or (reached.any() and not targets.any()):
        if len(plan.steps) == max_steps or not targets.any():
            names = [DOMAINS[k] for k in wanted]
            raise ValueError(f"no rates give the domains {names} their targets {targets.tolist()}; the nearest found give {reached.tolist()}")
        plan.steps.append((ahead - targets) / np.maximum(live, 1e-300))
        rated = plan.rates("parts")
        reached, ahead, live = sums(rated["rate"], rated["ahead"], (rated["rate"] > 0).cast("double"))
    every = lambda values: [float(values[wanted.index(k)]) if k in wanted else 0.0 for k in range(len(DOMAINS))]
    return MixPlan(wanted, every(targets), every(reached), plan.steps)


def copies(rate: Column, *key: Column) -> Column:
    """A whole number of uses for a rate; the same for the same key.

    Rates are rounded up or down at random, so that their mean is kept.
    """
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")


def plan_for(model: DomainModel, posteriors: DataFrame, weights: dict[str, float], at_most: tuple[str, ...] = ()) -> MixPlan:
    """The fitted rates; all are 1 if there were no labels to tell the domains apart."""
    return fit_rates(posteriors, weights, at_most=at_most) if model.index else MixPlan([*range(len(DOMAINS))], [], [], [])


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id``, ``tokens``, the probability of each domain, ``rate`` and ``copies`` for each row.

    A null or empty text has no tokens and gets the rate of its domain shares.
    Repeated rows are counted as often as they stand there. Without labels every
    rate is 1.
    """
    model = train_domain_model(docs, labels)
    found = stored(model.posteriors(docs.select("doc_id", "text")).select("doc.doc_id", "mass", "shares"), "posteriors")
    rate = plan_for(model, found, weights).rate()
    return found.select(
        "doc_id", F.col("mass").cast("long").alias("tokens"), *(F.col("shares")[k].alias(d) for k, d in enumerate(DOMAINS)), rate.alias("rate")
    ).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], at_most: tuple[str, ...] = ()) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as its rate says (:func:`fit_rates`), which may be never."""
    model = train_domain_model(docs, labels)
    found = stored(model.posteriors(docs).withColumn("doc_id", F.col("doc.doc_id")), "mixing")
    rate = plan_for(model, found, weights, at_most).rate()
    times = found.select("doc", copies(rate, F.col("doc_id")).alias("times")).filter("times > 0")
    return times.select(F.explode(F.array_repeat("doc", F.col("times"))).alias("doc")).select("doc.*")
