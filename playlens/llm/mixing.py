"""Sampling rates that bring a corpus to target shares of its domains.

Documents belong to domains softly: a naive Bayes classifier, fitted to
documents whose domain is known, gives each one a probability for each domain.
The rates are the nonnegative ones, nearest to 1, for which the expected
tokens of every domain meet its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def words_of(text: str = "text") -> Column:
    """The lower-case words of a text; an empty one where white space comes first or last."""
    return F.split(F.lower(text), r"[\t-\r ]+")


def domain_words(docs: DataFrame, labelled: DataFrame, documents: int = 20_000, words: int = 500) -> tuple[list[str], DataFrame]:
    """Domains, and the words that tell most about them with a log likelihood for each domain.

    labelled has doc_id and domain. The model is fitted to a bounded sample, the
    ``documents`` labelled doc_ids with the lowest hash; it has ``words``
    words at most. Each document counts a word once.
    """
    known = labelled.where("domain is not null and doc_id is not null").select("doc_id", "domain").distinct()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(documents)
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    sample = sample.select("domain", F.array_distinct(words_of()).alias("words")).checkpoint()
    sizes = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count("*").alias("n")).orderBy("domain").collect()}
    domains = list(sizes)
    if not domains:
        return [], sample.select(F.lit("").alias("word"), F.array().cast("array<double>").alias("weights")).limit(0)
    found = sample.select("domain", F.explode("words").alias("word")).where("word <> ''").groupBy("word").pivot("domain", domains).count().na.fill(0)
    # The share of each domain's documents with the word, smoothed.
    share = [(F.col(f"`{d}`") + 0.5) / (sizes[d] + 1.0) for d in domains]
    spread = (F.greatest(*share) - F.least(*share)) if len(share) > 1 else share[0]
    table = found.select("word", F.array(*(F.log(s) for s in share)).alias("weights"), spread.alias("spread"))
    return domains, table.orderBy(F.desc("spread"), "word").limit(words).select("word", "weights")


def domain_posteriors(docs: DataFrame, domains: list[str], words: DataFrame) -> DataFrame:
    """(doc_id, tokens, p) for each row of docs: its words, and a probability for each domain.

    Words' evidence is averaged over the known ones and scaled to eight, so that
    long documents don't become certain. Without known words all domains are alike.
    """
    k = len(domains)
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    every = numbered.select("doc_id", "row", F.explode_outer(words_of()).alias("word"))
    scored = every.join(F.broadcast(words), "word", "left")  # as many words as domain_words() allows
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(k)]
    one = F.count(F.when(F.col("word") != "", 1)).alias("tokens")
    scored = scored.groupBy("row", "doc_id").agg(one, F.count("weights").alias("hits"), *sums)
    mean = [F.when(F.col("hits") > 0, F.col(f"s{i}") / F.col("hits") * F.least(F.col("hits"), F.lit(8))).otherwise(0.0) for i in range(k)]
    scored = scored.select("doc_id", "tokens", *(m.alias(f"m{i}") for i, m in enumerate(mean)))
    top = F.greatest(*(F.col(f"m{i}") for i in range(k))) if k > 1 else F.col("m0")
    scored = scored.select("doc_id", "tokens", *(F.exp(F.col(f"m{i}") - top).alias(f"e{i}") for i in range(k)))
    total = sum((F.col(f"e{i}") for i in range(k)), F.lit(0.0))
    return scored.select("doc_id", "tokens", F.array(*(F.col(f"e{i}") / total for i in range(k))).alias("p"))


#: Times that a document is taken at most.
MOST_TIMES = 20.0


def _stepped(rate: Column, step: list[float]) -> Column:
    moved = rate - sum((F.col("p")[i] * s for i, s in enumerate(step)), F.lit(0.0))
    return F.least(F.greatest(F.lit(1.0), moved), F.lit(MOST_TIMES))


def fit_rates(posteriors: DataFrame, targets: list[float], tolerance: float = 1e-3, most_steps: int = 200) -> DataFrame:
    """Adds ``rate``, from 1 to MOST_TIMES, to (doc_id, tokens, p): projected gradient least squares from rates of 1.

    targets are tokens for each domain. A step costs one aggregate of as many
    numbers as there are domains. It is scaled by the tokens that each domain
    has, which bounds the curvature, so that no step overshoots. It stops when
    every domain is within ``tolerance`` of all targets' sum, or no step helps.
    """
    rows, rate = posteriors.checkpoint(), F.lit(1.0)
    k = range(len(targets))
    sums = [F.sum(F.col("p")[i] * F.col("tokens")) for i in k]
    have = [x or 0.0 for x in rows.agg(*sums).first()]
    whole = math.fsum(targets)
    rows, last = rows.withColumn("rate", rate), math.inf
    for done in range(1, most_steps + 1):
        now = [x or 0.0 for x in rows.agg(*(F.sum(F.col("p")[i] * F.col("tokens") * F.col("rate")) for i in k)).first()]
        worst = max(abs(n - t) for n, t in zip(now, targets, strict=True))
        if worst <= tolerance * whole or worst > last * 0.9999:
            break
        last = worst
        step = [(n - t) / h if h else 0.0 for n, t, h in zip(now, targets, have, strict=True)]
        rows = rows.withColumn("rate", _stepped(F.col("rate"), step))
        if done % 10 == 0:
            rows = rows.checkpoint()
    return rows


def mixing_rates(docs: DataFrame, labelled: DataFrame, evenness: float = 0.3, weights: dict[str, float] | None = None) -> DataFrame:
    """One row (doc_id, tokens, posteriors, rate) for each document.

    labelled has doc_id and domain. Domain shares are flattened: a target is the
    domain's own share to the power 1 - evenness. With weights, which has a positive
    number for every labelled domain, domains get tokens in proportion to those instead. No document is dropped or
    taken more than MOST_TIMES: rarer domains are repeated, and targets that this
    doesn't allow are met as nearly as it does. posteriors maps domains to probabilities. An empty or null
    text has no tokens and gets even posteriors; rows with the same doc_id are
    rated each by their text. Without labelled rows, every rate is 1.
    """
    domains, words = domain_words(docs, labelled)
    if not domains:
        count = F.size(F.filter(words_of(), lambda w: w != ""))
        none = F.create_map().cast("map<string,double>")
        return docs.select("doc_id", F.coalesce(F.when(F.col("text").isNotNull(), count), F.lit(0)).cast("bigint").alias("tokens"), none.alias("posteriors"), F.lit(1.0).alias("rate"))
    if weights is not None and (set(weights) != set(domains) or not all(0 < w < math.inf for w in weights.values())):
        raise ValueError(f"weights must give each of {domains} a positive number")
    rows = domain_posteriors(docs, domains, words.checkpoint()).checkpoint()
    have = [x or 0.0 for x in rows.agg(*(F.sum(F.col("p")[i] * F.col("tokens")) for i in range(len(domains)))).first()]
    wanted = [weights[d] for d in domains] if weights else [h ** (1 - evenness) for h in have]
    shape = [w if h else 0.0 for w, h in zip(wanted, have, strict=True)]
    scale = max((h / s for h, s in zip(have, shape, strict=True) if s), default=0.0)
    rated = fit_rates(rows, [scale * s for s in shape])
    names = F.array(*(F.lit(d) for d in domains))
    return rated.select("doc_id", "tokens", F.map_from_arrays(names, "p").alias("posteriors"), "rate")


def mixed_documents(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """The rows of docs, each as often as its rate in rated (doc_id, rate) says.

    A rate of 1.4 gives a document once, and a second time with a chance of
    0.4 that its doc_id decides. Rows without a rate are kept once.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_003)) / 1_000_003
    copies = rated.where("doc_id is not null").groupBy("doc_id").agg(F.max("rate").alias("_rate"))
    taken = docs.join(copies.select("doc_id", F.floor(F.col("_rate") + chance).cast("int").alias("_copies")), "doc_id", "left")
    every = F.explode(F.array_repeat(F.lit(True), F.coalesce("_copies", F.lit(1))))
    return taken.select("*", every.alias("_copy")).select(*(taken[c] for c in docs.columns))
