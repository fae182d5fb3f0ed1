"""Quality selection by importance resampling.

Two hashed n-gram models, one of the documents labelled good and one of the whole corpus, give each document
a weight: how much likelier its n-grams are under the good model. The raw model counts every document, so
junk of a kind that no label covers is rare among good documents too and weighs little. Copies and near copies
share one document's count among them, each with its own label, or their harmless n-grams would look good or
bad with them. Where labels tell good from bad, a deficit among the labelled documents
alone is evidence as well, as it shows in fewer documents. Weights never exceed 1, so long documents
cannot buy off their bad passages, and n-grams whose counts differ by no more than chance are neutral.
Documents are then drawn without replacement by Gumbel top-k over their log weights, as many as the
weights say are good.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import broadcast_if_stored_small, read_documents, store
from logweave.llm.word_numbers import hash_tokens

BUCKETS = 1 << 18
SHARPNESS = 20.0  # log weights are multiplied by this before the Gumbel noise is added
CHANCE = 5.0  # standard deviations within which counts agree
LEAST_RATIO = 0.3  # n-grams are held against a document only when this much rarer among good ones
COPY_KEYS = 5
_BLOCK = 1 << 20  # characters of text cut into words at once
_FACTORS = np.random.default_rng(0).integers(1 << 63, size=6 * COPY_KEYS, dtype="uint64") * np.uint64(2) + np.uint64(1)


def hashed_ngrams(texts):
    """For each text, its hashed words and word pairs.

    Shouted words, runs of symbols and immediate repetitions each map to one feature of their own.
    """
    block, held = [], 0
    for text in texts:
        block.append(text if isinstance(text, str) else "")
        held += len(block[-1])
        if held >= _BLOCK:
            yield from _ngrams_of_block(block)
            block, held = [], 0
    yield from _ngrams_of_block(block)


def _ngrams_of_block(texts: list[str]):
    hashes, owners = hash_tokens(texts)
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) >> np.uint64(1)
    pairs[hashes[:-1] == hashes[1:]] = 1
    edges = np.searchsorted(owners, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(edges, edges[1:]):
        yield np.concatenate([hashes[start:end], pairs[start:max(start, end - 1)]]).view("int64")


def _log_ratios(n_good: np.ndarray, n_all: np.ndarray, share: float) -> np.ndarray:
    """Log ratio of the good model to that of all documents counted where it is clearly below chance, else 0."""
    expected = n_all * share
    log_ratio = np.log((n_good + 1) / (expected + 1))
    by_chance = expected - n_good <= CHANCE * np.sqrt(expected * (1 - share))
    return np.where(by_chance | (log_ratio > np.log(LEAST_RATIO)), 0.0, log_ratio)


def copy_keys(ngrams: np.ndarray) -> np.ndarray:
    """COPY_KEYS hashes of a text; two texts share each with the sixth power of their similarity."""
    if not len(ngrams):
        return np.zeros(COPY_KEYS, "int64")
    parts = np.array_split(ngrams.view("uint64"), 1 + len(ngrams) // 4096)
    least = np.min([np.multiply.outer(_FACTORS, part).min(axis=1) for part in parts], axis=0).reshape(COPY_KEYS, 6)
    keys = np.arange(COPY_KEYS, dtype="uint64")
    for column in least.T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.astype("int64")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def text_shares(docs: DataFrame) -> DataFrame:
    """(shared_hash, share) of the texts that have copies or near copies: one by how many documents share a key.

    Unlike texts hardly ever share a key, so they keep their full count.
    """
    def keys(frames):
        for frame in frames:
            yield frame[["text_hash"]].assign(copy_keys=[copy_keys(ngrams) for ngrams in hashed_ngrams(frame["text"])])

    keyed = store(docs.selectExpr("xxhash64(text) AS text_hash", "text").mapInPandas(keys, "text_hash bigint, copy_keys array<bigint>"), "copy-keys")
    single = keyed.selectExpr("text_hash", "explode(copy_keys) AS copy_key")
    shared = store(single.groupBy("copy_key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    return store(single.join(broadcast_if_stored_small(shared), "copy_key").groupBy(F.col("text_hash").alias("shared_hash"), "copy_key")
                 .agg(F.first("n").alias("n")).groupBy("shared_hash")
                 .agg(F.expr(f"{COPY_KEYS}D / (sum(n) + {COPY_KEYS} - count(*))").alias("share")), "text-shares")


def _counted(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(text, n_good, n_labelled, n_all): what each document adds to the counts."""
    return (docs.join(broadcast_if_stored_small(text_shares(docs)), F.expr("xxhash64(text) = shared_hash"), "left")
            .join(broadcast_if_stored_small(labelled), F.expr("doc_id = labelled_id"), "left")
            .selectExpr("text", "coalesce(share, 1D) AS n_all", "is_good")
            .selectExpr("text", "if(is_good, n_all, 0D) AS n_good", "if(is_good IS NULL, 0D, n_all) AS n_labelled", "n_all"))


def fit(docs: DataFrame, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram hashes in order, their log ratios) of the n-grams that speak against a document.

    labelled has distinct `labelled_id` and `is_good`. Counts over a fixed number of buckets find the few
    buckets worth a closer look; exact counts follow for the n-grams in those alone.
    """
    examples = _counted(docs, labelled)
    names = ["n_good", "n_labelled", "n_all"]

    def count_buckets(frames):
        held, documents = np.zeros((BUCKETS, 3)), np.zeros(3)
        for frame in frames:
            for adds, ngrams in zip(frame[names].to_numpy(), hashed_ngrams(frame["text"])):
                held[np.unique(ngrams % BUCKETS)] += adds
                documents += adds
        seen = np.flatnonzero(held[:, 2])
        yield pd.DataFrame(np.vstack([documents, held[seen]]), columns=names).assign(bucket=[-1, *seen])

    sums = [F.sum(name).alias(name) for name in names]
    counts = (examples.mapInPandas(count_buckets, "bucket int, n_good double, n_labelled double, n_all double")
              .groupBy("bucket").agg(*sums).toPandas().set_index("bucket"))
    n_good, n_labelled, n_all = counts.loc[-1] if -1 in counts.index else (0, 0, 0)
    if not 0 < n_good < n_all:
        return np.zeros(0, "int64"), np.zeros(0)
    shares = {"n_labelled": n_good / n_labelled, "n_all": n_good / n_all}
    counts = counts.drop(index=-1)
    suspect = np.zeros(BUCKETS, bool)
    for name, share in shares.items():
        # Harmless n-grams in a bucket dilute a bad one, so any clear deficit counts here.
        expected = counts[name].to_numpy() * share
        suspect[counts.index[expected - counts["n_good"].to_numpy() > CHANCE / 2 * np.sqrt(expected * (1 - share))]] = True

    def count_ngrams(frames):
        for frame in frames:
            found = [np.unique(ngrams[suspect[ngrams % BUCKETS]]) for ngrams in hashed_ngrams(frame["text"])]
            if found:
                adds = np.repeat(frame[names].to_numpy(), [len(n) for n in found], axis=0)
                yield pd.DataFrame(adds, columns=names).assign(ngram=np.concatenate(found)).groupby("ngram", as_index=False).sum()

    clear = " OR ".join(f"{name} * {share} - n_good > {CHANCE} * sqrt({name} * {share * (1 - share)})" for name, share in shares.items())
    exact = (examples.mapInPandas(count_ngrams, "ngram bigint, n_good double, n_labelled double, n_all double").groupBy("ngram").agg(*sums)
             .where(clear).orderBy("ngram").toPandas())
    ratios = np.minimum(*(_log_ratios(exact["n_good"].to_numpy(float), exact[name].to_numpy(float), share) for name, share in shares.items()))
    return exact["ngram"].to_numpy("int64")[ratios < 0], ratios[ratios < 0]


def weigh(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], seed: int = 0) -> DataFrame:
    """(doc_id, text_hash, log_weight, draw): draw is the sharpened log weight plus Gumbel noise.

    The noise comes from a hash of the row, so a task that runs again draws the same.
    """
    known, ratios = model

    def log_weight(ngrams: np.ndarray) -> float:
        """Sum over the distinct n-grams that the model knows."""
        at = np.searchsorted(known, ngrams)
        at[at == len(known)] = 0
        return ratios[np.unique(at[known[at] == ngrams])].sum()

    def score(frames):
        for frame in frames:
            weights = [log_weight(ngrams) if len(known) else 0.0 for ngrams in hashed_ngrams(frame["text"])]
            yield frame.drop(columns="text").assign(log_weight=np.array(weights, float))

    columns = docs.selectExpr("doc_id", "text", "xxhash64(text) AS text_hash")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash bigint, log_weight double"
    return columns.mapInPandas(score, schema).withColumn("draw", F.expr(
        f"{SHARPNESS}D * log_weight - ln(-ln((pmod(xxhash64(doc_id, text_hash, {seed}), 1L << 52) + 0.5D) / (1L << 52)))"))


def top_k_threshold(drawn: DataFrame, k: int) -> float:
    """The k-th largest draw, found by counting in ever narrower bins instead of sorting in one task."""
    low, high = drawn.agg(F.min("draw"), F.max("draw")).first()
    above = 0
    while True:
        width = (high - low) / 4096
        if width <= 0 or low + width == low:
            return low
        bins = drawn.where(F.col("draw").between(low, high)).groupBy(
            F.expr(f"least(4095, int((draw - {low!r}D) / {width!r}D))").alias("bin")).count().collect()
        for bin_no, n in sorted(((r["bin"], r["count"]) for r in bins), reverse=True):
            if above + n >= k:
                break
            above += n
        if n == 1:
            edge = drawn.where(F.col("draw").between(low, high)).where(
                F.expr(f"least(4095, int((draw - {low!r}D) / {width!r}D))") == bin_no)
            return edge.agg(F.min("draw")).first()[0]
        low, high = low + bin_no * width, min(high, low + (bin_no + 1) * width)


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, text_hash, log_weight, draw, kept) for every document.

    labels has doc_id, quality and toxic. Without any good label all documents weigh the same and stay.
    """
    labelled = store(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.expr("bool_and(quality = 1 AND coalesce(toxic, 0) = 0)").alias("is_good")), "labelled-documents")
    drawn = store(weigh(docs, fit(docs, labelled), seed), "importance-draws")
    k = drawn.agg(F.expr(f"cast(round(coalesce(sum(exp({SHARPNESS}D * log_weight)), 0D)) AS bigint)")).first()[0]
    threshold = top_k_threshold(drawn, k) if k else float("inf")
    return drawn.withColumn("kept", F.col("draw") >= F.lit(threshold))


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document against those labelled good and sample the good share of the corpus.

    NULL and empty texts hold no n-grams, weigh 1 and stay. Repeated rows come back as often as they occur.
    """
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return resample(read_documents(spark, data_dir).select("doc_id", "text"), labels).select("doc_id", "log_weight", "draw", "kept")
