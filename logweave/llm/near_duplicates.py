"""Near-duplicate documents by HyperMinHash signatures, with every link confirmed on full shingle sets.

A signature splits the hashed shingles into buckets and keeps each bucket's smallest hash as a leading-zero
count and a few mantissa bits. Bands of registers propose candidates, the registers' agreement, corrected
for chance collisions, estimates their Jaccard similarity, and whole sets confirm it.

Large groups of copies stay cheap because candidates come in two steps. First every document meets the most
central document of each of its bands, the one whose bands are fullest: in a group of edited copies that is
the original or close to it. Bands that still hold more than one group hand their documents to the second
step, which looks at rare shingles: with each set in order of how many of these documents share a shingle,
two sets that are similar enough must meet early in that order. Edited copies of one text differ in just
those rare shingles, so they meet only where they share an edit. This step loses no pair. Documents with
equal sets are one candidate throughout.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweave.llm.common import read_documents, store

REGISTERS, BAND_SIZE, MANTISSA = 128, 4, 10
EMPTY = 0xFFFF
SIMILARITY = 80  # per cent
# A pair of similarity 0.8 misses all 32 bands once in 20 million. These limits lie 4.5 standard deviations
# from what its registers and sketch bits show on average; a pair beyond them is left to the second step.
LEAST_ESTIMATE = 0.64
MOST_BITS_APART = 28


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, an empty one has none."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []  # ASCII only, both
    hashes = np.fromiter(map(xxh64_intdigest, words), "uint64", len(words))
    count = max(1, len(hashes) - size + 1) if len(hashes) else 0
    mixed = np.full(count, min(size, len(hashes)), "uint64")
    for at in range(min(size, len(hashes))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + count]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket: leading zeros of its smallest hash, then mantissa bits."""
    bits = 64 - REGISTERS.bit_length() + 1
    at = np.searchsorted(hashes, np.arange(REGISTERS, dtype="uint64") << np.uint64(bits))
    smallest = hashes[np.minimum(at, len(hashes) - 1)]
    held = (at < len(hashes)) & (smallest >> np.uint64(bits) == np.arange(REGISTERS, dtype="uint64"))
    fraction, exponent = np.frexp((smallest & np.uint64((1 << bits) - 1)).astype(float) + 1)
    registers = ((bits + 1 - exponent) << MANTISSA) + ((2 * fraction - 1) * (1 << MANTISSA)).astype(int)
    return np.where(held, registers, EMPTY).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of signature pairs (rows). Chance agreement of 2**-MANTISSA / 6 is taken out."""
    either = (a != EMPTY) | (b != EMPTY)
    agree = ((a == b) & either).sum(1) / np.maximum(either.sum(1), 1)
    chance = 2.0 ** -MANTISSA / 6
    return (agree - chance) / (1 - chance)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_hash, registers) per row; registers are NULL for empty sets."""
    def sketches(frames):
        for frame in frames:
            out = []
            for text in frame["text"]:
                hashes = shingle_hashes(text, size)
                digest = hashlib.blake2b(hashes.tobytes(), digest_size=8).digest()
                out.append((len(hashes), int.from_bytes(digest, "little", signed=True), signature(hashes).tobytes() if len(hashes) else None))
            yield pd.concat([frame[["doc_id", "text_hash"]], pd.DataFrame(out, columns=["n_shingles", "set_hash", "registers"], index=frame.index)], axis=1)

    return docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text").mapInPandas(
        sketches, f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash bigint, n_shingles bigint, set_hash bigint, registers binary")


def band_rows(sets: DataFrame) -> DataFrame:
    """(band, node, n, bits_a, bits_b): one row per band of a signature that holds anything."""
    def bands(frames):
        for frame in frames:
            if len(frame):
                registers = np.frombuffer(b"".join(frame["registers"]), "<u2").reshape(len(frame), REGISTERS)
                values = np.ascontiguousarray(registers).view("<u8")
                row, band = np.nonzero(values != np.uint64(0xFFFFFFFFFFFFFFFF))
                keys = (values[row, band] ^ (band.astype("uint64") << np.uint64(59))) * np.uint64(0x9E3779B97F4A7C15) + band.astype("uint64")
                bits = np.packbits((registers ^ (registers >> 3)) & 1, axis=1).view("<i8")
                yield pd.DataFrame({"band": keys.astype("int64"), "node": frame["node"].to_numpy()[row],
                                    "n": frame["n"].to_numpy()[row], "bits_a": bits[row, 0], "bits_b": bits[row, 1]})

    return sets.select("node", "n", "registers").mapInPandas(
        bands, "band bigint, node bigint, n bigint, bits_a bigint, bits_b bigint")


def _plausible(a: str, b: str) -> str:
    return (f"100 * least({a}.n, {b}.n) >= {SIMILARITY} * greatest({a}.n, {b}.n) AND "
            f"bit_count({a}.bits_a ^ {b}.bits_a) + bit_count({a}.bits_b ^ {b}.bits_b) <= {MOST_BITS_APART}")


def likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures are similar enough."""
    @F.pandas_udf("double")
    def estimated(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(b"".join(x), "<u2").reshape(len(x), REGISTERS) for x in (a, b)]
        return pd.Series(estimate(*rows))

    registers = sets.select("node", "registers")
    return (pairs.join(registers.selectExpr("node AS a", "registers AS of_a"), "a").join(registers.selectExpr("node AS b", "registers AS of_b"), "b")
            .where(estimated("of_a", "of_b") >= LEAST_ESTIMATE).select("a", "b"))


def texts_of(nodes: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text): a text with the set of each node."""
    return (nodes.join(sets.select("node", "example.*"), "node").alias("s")
            .join(docs.select("doc_id", "text").alias("d"), F.expr("s.doc_id <=> d.doc_id AND s.text_hash = xxhash64(d.text)"))
            .groupBy("node").agg(F.min("text").alias("text")))


def confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The stored pairs (a, b) whose whole shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out, last = [], (None, None)
        for text_a, text_b in zip(a, b):
            if last[0] != text_a:
                last = (text_a, shingle_hashes(text_a, size))
            other = shingle_hashes(text_b, size)
            common = len(np.intersect1d(last[1], other, assume_unique=True))
            out.append(100 * common >= SIMILARITY * (len(last[1]) + len(other) - common))
        return pd.Series(out, dtype=bool)

    texts = texts_of(pairs.selectExpr("explode(array(a, b)) AS node").distinct(), sets, docs)
    return (pairs.join(texts.selectExpr("node AS a", "text AS text_a"), "a").join(texts.selectExpr("node AS b", "text AS text_b"), "b")
            .where(similar("text_a", "text_b")).select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node each one reaches, by alternating large-star and small-star.

    Each step is stored, so lineage stays short. Nodes without edges have no row.
    """
    edges = store(edges.selectExpr("greatest(a, b) AS u", "least(a, b) AS v").where("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
        large = both.join(least, "u").where("v > u").selectExpr("v AS u", "m AS v").distinct()
        large = store(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").selectExpr("v AS u", "m AS v").unionByName(least.selectExpr("u", "m AS v"))
        edges = store(small.where("u != v").distinct(), "small-star")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            return edges.selectExpr("u AS node", "v AS component")
        before = now


def star_pairs(shared: DataFrame) -> DataFrame:
    """Per band, the plausible pairs of its most central node with all others."""
    pivots = shared.groupBy("band").agg(F.min(F.expr("struct(-fill AS rank, node, n, bits_a, bits_b)")).alias("p"))
    return (shared.alias("m").join(pivots.select("band", "p.*").alias("p"), F.expr(f"m.band = p.band AND m.node != p.node AND {_plausible('m', 'p')}"))
            .selectExpr("least(m.node, p.node) AS a", "greatest(m.node, p.node) AS b").distinct())


def rare_shingles(texts: DataFrame, size: int) -> DataFrame:
    """(node, shingle, n, rest): the shingles by which each text must meet any similar one of texts (node, text).

    Shingles are in order of the number of texts that have them, and rest counts a text's shared ones from
    this one on. Two sets have no more in common than the rest after the first shingle they share, so a
    shingle with too small a rest can't be the first of a similar pair.
    """
    def shingles(frames):
        for frame in frames:
            hashes = [shingle_hashes(text, size) for text in frame["text"]]
            if hashes:
                counts = [len(h) for h in hashes]
                yield pd.DataFrame({"node": np.repeat(frame["node"].to_numpy(), counts), "n": np.repeat(counts, counts),
                                    "shingle": np.concatenate(hashes).view("int64")})

    held = store(texts.mapInPandas(shingles, "node bigint, n bigint, shingle bigint"), "shingles")
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    later = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))
    return (held.join(shared, "shingle").withColumn("rest", F.row_number().over(later))
            .where(f"100 * rest >= {SIMILARITY} * n").drop("holders"))


def rare_pairs(rare: DataFrame) -> DataFrame:
    """The pairs of nodes in different groups that may be similar by the rare shingles (with grp) they share.

    Of two such nodes at least one is outside the shingle's commonest group, so a large group is never
    compared with itself.
    """
    mixed = (rare.groupBy("shingle", "grp").agg(F.count("*").alias("members"))
             .groupBy("shingle").agg(F.count("*").alias("groups"), F.max(F.struct("members", "grp")).alias("largest")).where("groups > 1"))
    outside = rare.join(mixed.selectExpr("shingle", "largest.grp AS common"), "shingle").where("grp != common")
    return (outside.alias("x").join(rare.alias("y"), F.expr(
        f"x.shingle = y.shingle AND x.grp != y.grp AND {100 + SIMILARITY} * least(x.rest, y.rest) >= {SIMILARITY} * (x.n + y.n)"))
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b").distinct())


def near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) for every row of docs (doc_id, text).

    Documents without words are linked with nothing. component_id is the smallest doc_id reachable; NULL
    ids are passed over unless a group has no other. Rows that repeat an id are judged each by its text.
    """
    sketches = store(sketch(docs, size), "signatures")
    # One node per distinct set, with one document that has it.
    sets = store(sketches.where("n_shingles > 0").groupBy(F.col("set_hash").alias("node")).agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("example"),
        F.first("n_shingles").alias("n"), F.first("registers").alias("registers")), "distinct-sets")
    bands = store(band_rows(sets), "bands")
    shared = bands.join(bands.groupBy("band").agg(F.count("*").alias("fill")).where("fill > 1"), "band")
    central = shared.groupBy("node").agg(F.sum("fill").alias("fill"))
    shared = store(shared.drop("fill").join(central, "node"), "shared-bands")
    links = store(confirm(store(likely(star_pairs(shared), sets), "likely-pairs"), sets, docs, size), "links")

    grouped = (shared.select("band", "node").join(components(links), "node", "left")
               .selectExpr("band", "node", "coalesce(component, node) AS grp"))
    mixed = grouped.groupBy("band").agg(F.min("grp").alias("first"), F.max("grp").alias("last")).where("first != last")
    apart = store(grouped.join(mixed.select("band"), "band").select("node", "grp").distinct(), "still-apart")
    rare = store(rare_shingles(texts_of(apart.select("node"), sets, docs), size).join(apart, "node"), "rare-shingles")
    groups = components(links.unionByName(confirm(store(rare_pairs(rare), "rare-pairs"), sets, docs, size)))

    by_set = store(sets.join(groups, "node", "left").selectExpr("node AS set_hash", "least_id", "coalesce(component, node) AS component"), "groups")
    smallest = by_set.groupBy("component").agg(F.min("least_id").alias("smallest"))
    return (sketches.join(by_set.join(smallest, "component").select("set_hash", "smallest"), "set_hash", "left")
            .selectExpr("doc_id", "text_hash", "n_shingles", "if(n_shingles = 0, doc_id, smallest) AS component_id")
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by the similarity of their sets of 4-word shingles."""
    return near_duplicates(read_documents(spark, data_dir).select("doc_id", "text"), size=4).drop("text_hash")
