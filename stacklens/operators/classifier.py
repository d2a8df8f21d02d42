"""A learned detector: predict technologies from page evidence where no rule fires.

Each successful capture is turned into a bag of evidence tokens (words of
its scripts, announced server products, header names, generator words, div
ids and link extensions), hashed once into buckets with ``xxhash64``.  Every
technology owns a block of buckets (bucket 0 is its bias), and one logistic
regression over the labelled (domain, technology) pairs learns all blocks
at once.  Scoring broadcasts the technologies x buckets weight matrix (size
checked) to an Arrow-batched pandas UDF that sums each capture's buckets for
all technologies in one gather, so no per-technology rows or strings are
built for the captures.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacklens.functions.keys import domain_key
from stacklens.operators import catalog as cat
from stacklens.operators.extract import evidence
from stacklens.storage import shared_dir, written

# Hashed buckets per technology; the weight matrix broadcast for scoring is
# technologies x buckets, checked against MAX_WEIGHT_BYTES.
BUCKETS = 1 << 14
MAX_WEIGHT_BYTES = 64 << 20
# Value of a token against 1 for a hint: a page has hundreds of tokens, and few
# labels to learn each from, so the penalty must weigh on them more.
TOKEN_SCALE = 0.1


def _words(text: Column, prefix: str) -> Column:
    parts = F.filter(F.split(text, r"[^a-z0-9]+"), lambda w: F.length(w) > 1)
    return F.transform(F.array_distinct(parts), lambda w: F.concat(F.lit(prefix), w))


def evidence_tokens(captures: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """(capture_id, domain, fetched_at, tokens) for every distinct successful capture.

    With ``rules`` the default ``technologies`` of each capture are added from
    the same evidence pass.
    """
    feats = cat.with_internal_links(evidence(captures, keep=("capture_id", "domain", "fetched_at")))
    header_tokens = F.transform(
        F.map_entries("header_map"),
        lambda e: F.concat(F.lit("h:"), e["key"], F.lit("="), F.regexp_extract(e["value"], r"^[^/ ]*", 0)),
    )
    script_words = F.flatten(F.transform("scripts", lambda s: _words(s, "s:")))
    extensions = F.transform(
        F.filter(
            F.transform("links", lambda u: F.regexp_extract(u, r"\.([a-z0-9]{1,6})(?:[?#]|$)", 1)),
            lambda x: x != "",
        ),
        lambda x: F.concat(F.lit("x:"), x),
    )
    tokens = F.array_distinct(
        F.concat(
            header_tokens,
            script_words,
            _words(F.col("generator"), "g:"),
            F.transform("div_ids", lambda d: F.concat(F.lit("d:"), d)),
            extensions,
        )
    )
    cols = ["capture_id", "domain", "fetched_at", tokens.alias("tokens")]
    if rules is not None:
        cols.append(cat.stack_of(cat.fired_rules(cat.load_rules(rules))).alias("technologies"))
    return feats.select(*cols).dropDuplicates()


def bucket_ids(tokens: Column) -> Column:
    """Hashed feature buckets (1 .. BUCKETS-1) of a token array; 0 is the bias."""
    return F.array_distinct(
        F.transform(tokens, lambda t: (F.pmod(F.xxhash64(t), F.lit(BUCKETS - 1)) + 1).cast("int"))
    )


#: What a page says about one technology, with a weight that all technologies share.
NAMED, DETECTED = 0, 1


def _names(text: Column, technology: Column) -> Column:
    """Whether joined tokens hold the letters and digits of a technology's name."""
    key = F.regexp_replace(F.lower(technology), "[^a-z0-9]+", "")
    return (F.length(key) > 1) & text.contains(key)


def training_pairs(tokens: DataFrame, resolved: DataFrame) -> DataFrame:
    """Labelled pairs with the buckets and hints of the domain's latest successful capture.

    A hint says that the page names the technology, or that its rules fire, if
    ``tokens`` has the detected ``technologies``.
    """
    latest = (
        tokens.withColumn("dkey", domain_key(F.col("domain")))
        .groupBy("dkey")
        .agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    )
    detected = F.col("technologies") if "technologies" in tokens.columns else F.array().cast("array<string>")
    pages = tokens.select("capture_id", bucket_ids(F.col("tokens")).alias("buckets"), F.array_join("tokens", " ").alias("text"), detected.alias("detected"))
    per_domain = latest.join(pages, "capture_id")
    hints = [F.when(_names(F.col("text"), F.col("technology")), NAMED), F.when(F.array_contains("detected", F.col("technology")), DETECTED)]
    return resolved.join(per_domain, resolved["domain"] == per_domain["dkey"]).select(
        resolved["domain"],
        "technology",
        F.col("present").cast("double").alias("label"),
        "buckets",
        F.array_compact(F.array(*hints)).alias("hints"),
    )


@dataclass
class BlockModel:
    """Per-technology weights over hashed buckets (bucket 0 is the bias), and the shared weights of hints."""

    technologies: list[str]
    weights: np.ndarray
    shared: np.ndarray
    intercept: float


def fit(pairs: DataFrame, technologies: list[str], reg_param: float = 0.003, max_iter: int = 50) -> BlockModel:
    """One logistic regression in which every technology owns a block of buckets.

    A pair's features are its bias and token buckets inside its technology's
    block, so the blocks act as separate per-technology models trained in a
    single fit.  Vectors are built only for the labelled pairs, and only over
    buckets that they hold: every step sends a gradient of that width to the
    driver, and the weights of all other buckets are 0.
    """
    if len(technologies) * BUCKETS * 4 > MAX_WEIGHT_BYTES:
        raise ValueError("too many technologies for the weight matrix")
    index = {t: i for i, t in enumerate(technologies)}
    wanted = pairs.where(F.col("technology").isin(technologies))
    held = wanted.select("technology", F.explode("buckets").alias("bucket")).groupBy("technology").agg(F.collect_set("bucket").alias("held"))
    blocks = [index[r.technology] * BUCKETS + np.array(r.held, np.int64) for r in held.collect()]  # one row a technology
    used = np.union1d(np.arange(len(technologies)) * BUCKETS, np.concatenate([np.empty(0, np.int64), *blocks]))
    size, places = len(used), pairs.sparkSession.sparkContext.broadcast(used)

    @F.udf(VectorUDT())
    def features(tech, buckets, hints):
        base = index[tech] * BUCKETS
        ids = np.searchsorted(places.value, sorted({base} | {base + int(b) for b in buckets})).tolist()
        said = sorted(size + int(h) for h in hints)
        return SparseVector(size + 2, ids + said, [TOKEN_SCALE] * len(ids) + [1.0] * len(said))

    data = wanted.select("label", features("technology", "buckets", "hints").alias("features"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, standardization=False)
    model = lr.fit(data)
    found = model.coefficients.toArray().astype(np.float32)
    weights = np.zeros(len(technologies) * BUCKETS, np.float32)
    weights[used] = TOKEN_SCALE * found[:size]
    return BlockModel(list(technologies), weights.reshape(len(technologies), BUCKETS), found[size:], float(model.intercept))


def pair_probability(model: BlockModel, pairs: DataFrame) -> DataFrame:
    """Add ``probability`` to rows holding ``technology``, ``buckets`` and ``hints``."""
    # Plain values only: broadcasts are unpickled without this package.
    shared = pairs.sparkSession.sparkContext.broadcast((model.technologies, model.weights, model.shared, model.intercept))

    @F.pandas_udf("double")
    def probability(techs: pd.Series, buckets: pd.Series, hints: pd.Series) -> pd.Series:
        names, weights, hint_weights, intercept = shared.value
        index = {t: i for i, t in enumerate(names)}
        out = []
        for t, b, h in zip(techs, buckets, hints):
            row = weights[index[t]]
            out.append(intercept + row[0] + float(row[np.asarray(b, dtype=np.int64)].sum() + hint_weights[np.asarray(h, dtype=np.int64)].sum()))
        return pd.Series(1.0 / (1.0 + np.exp(-np.asarray(out, dtype=np.float64))))

    return pairs.withColumn("probability", probability("technology", "buckets", "hints"))


def score_captures(model: BlockModel, rows: DataFrame) -> DataFrame:
    """(capture_id, domain, technology, probability) for every model technology
    that a row's ``technologies`` (rule detections) does not already hold."""
    shared = rows.sparkSession.sparkContext.broadcast((model.technologies, model.weights, model.shared, model.intercept))

    @F.pandas_udf("technology array<string>, probability array<double>")
    def predict(buckets: pd.Series, detected: pd.Series, named: pd.Series) -> pd.DataFrame:
        techs, weights, hint_weights, intercept = shared.value
        names, probs = [], []
        for b, det, says in zip(buckets, detected, named):
            s = intercept + weights[:, 0] + np.asarray(says, np.float32) * hint_weights[0] + weights[:, np.asarray(b, dtype=np.int64)].sum(axis=1)
            p = 1.0 / (1.0 + np.exp(-s.astype(np.float64)))
            seen = set(det)
            keep = [i for i, t in enumerate(techs) if t not in seen]
            names.append([techs[i] for i in keep])
            probs.append([float(p[i]) for i in keep])
        return pd.DataFrame({"technology": names, "probability": probs})

    text = rows.select("capture_id", "domain", "tokens", "technologies", F.array_join("tokens", " ").alias("text"))
    named = F.array(*[_names(F.col("text"), F.lit(t)) for t in model.technologies])
    scored = text.select("capture_id", "domain", predict(bucket_ids(F.col("tokens")), "technologies", named).alias("s"))
    return scored.select(
        "capture_id", "domain", F.explode(F.arrays_zip("s.technology", "s.probability")).alias("z")
    ).select("capture_id", "domain", F.col("z.technology").alias("technology"), F.col("z.probability").alias("probability"))


def learned_stack_classifier(captures: DataFrame, rules: DataFrame, resolved: DataFrame) -> DataFrame:
    """Score every successful capture for each technology its rules did not detect.

    Returns (capture_id, domain, technology, probability, predicted) where
    ``predicted`` is probability >= 0.5.  Every labelled technology is learned,
    also those that no rule knows; more than the weight matrix can hold raise
    an error.  Each capture's tokens are
    hashed once and scored against every technology with one gather-sum over
    the broadcast weight matrix.
    """
    shared_dir(captures.sparkSession)
    tokens = evidence_tokens(captures, rules).checkpoint()
    # One name more than fits is enough for ``fit`` to refuse.
    most = MAX_WEIGHT_BYTES // (BUCKETS * 4) + 1
    names = resolved.where("technology is not null").select("technology").distinct().limit(most)
    techs = sorted(r["technology"] for r in names.collect())
    if not techs:
        return captures.sparkSession.createDataFrame(
            [], "capture_id long, domain string, technology string, probability double, predicted boolean"
        )
    model = fit(training_pairs(tokens, resolved), techs)
    out = score_captures(model, tokens)
    return out.select(
        "capture_id", "domain", "technology", "probability", (F.col("probability") >= 0.5).alias("predicted")
    )


def evaluate(captures: DataFrame, rules: DataFrame, resolved: DataFrame, folds: int = 5) -> DataFrame:
    """Held-out precision and recall of the learned detector per labelled technology.

    Domains are dealt into folds by a hash, and the pairs of a fold are judged
    by a model that saw no label or page of its domains.
    """
    shared_dir(captures.sparkSession)
    held_by = F.pmod(F.xxhash64("domain"), F.lit(folds))
    pairs = written(training_pairs(evidence_tokens(captures, rules).checkpoint(), resolved).withColumn("fold", held_by), "classifier")
    most = MAX_WEIGHT_BYTES // (BUCKETS * 4) + 1
    techs = sorted(r["technology"] for r in pairs.select("technology").distinct().limit(most).collect())
    judged = pairs.limit(0).withColumn("probability", F.lit(0.0))
    for fold in range(folds):
        tested, others = pairs.where(F.col("fold") == fold), pairs.where(F.col("fold") != fold)
        if others.isEmpty():
            judged = judged.unionByName(tested.withColumn("probability", F.lit(0.0)))
        elif not tested.isEmpty():
            judged = judged.unionByName(pair_probability(fit(others, techs), tested))
    present, predicted = F.col("label") == 1, F.col("probability") >= 0.5
    counts = judged.groupBy("technology").agg(
        F.count(F.when(present, 1)).alias("n_present"),
        F.count(F.when(~present, 1)).alias("n_absent"),
        F.count(F.when(present & predicted, 1)).alias("tp"),
        F.count(F.when(~present & predicted, 1)).alias("fp"),
    )
    return counts.select(
        "*", F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"), F.try_divide("tp", "n_present").alias("recall")
    )
