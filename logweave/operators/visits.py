"""Visits of recognised visitors: steps, frequent paths, central pages and shared audiences."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import broadcast_if_small, stored


def visit_steps(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(domain, visit, pos, page): the pages that each visit opens one after the other.

    A visit is one visitor's clicks on one site without a longer pause; its id is its first click. Reloads are
    no steps, clicks with a NULL visitor, domain or page are left out, and repeated clicks count once.
    """
    known = clicks.where("visitor IS NOT NULL AND domain IS NOT NULL AND page IS NOT NULL").dropDuplicates(["click_id"])
    in_order = Window.partitionBy("domain", "visitor").orderBy("clicked_at", "click_id")
    before = known.withColumn("pause", F.col("clicked_at") - F.lag("clicked_at").over(in_order)).withColumn("last_page", F.lag("page").over(in_order))
    opens = f"pause IS NULL OR pause > INTERVAL '{gap_minutes}' MINUTE"
    visits = before.withColumn("opens", F.expr(f"if({opens}, click_id, NULL)")).withColumn("visit", F.last("opens", ignorenulls=True).over(in_order))
    return visits.where("opens IS NOT NULL OR page != last_page").select(
        "domain", "visit", F.row_number().over(Window.partitionBy("visit").orderBy("clicked_at", "click_id")).alias("pos"), "page")


# ---------------------------------------------------------------------------------------------
# Frequent paths.

def frequent_paths(steps: DataFrame, least_visits: int = 3, least_share: float = 0.01) -> DataFrame:
    """(domain, path, visits): runs of two or more steps that enough of a site's visits contain.

    A path is left out when one a step longer has it and as many visits. Lengths double: a path of up to twice
    the length known so far is named by the known paths at its beginning and at its end, so finding the longest
    path takes few rounds. A name is the first place where the path occurs, which also serves to spell it out.
    """
    needed = steps.groupBy("domain").agg(F.countDistinct("visit").alias("n")).select(
        "domain", F.greatest(F.lit(least_visits), F.ceil(F.col("n") * F.lit(str(least_share)).cast("decimal(10,9)"))).alias("needed"))

    def frequent(candidates: DataFrame, keys: list[str]) -> DataFrame:
        """Occurrences of the candidates with enough visits, each with its name `at` and number of visits."""
        by_visit = candidates.groupBy("domain", "length", *keys, "visit").agg(F.min("pos").alias("pos"))
        common = by_visit.groupBy("domain", "length", *keys).agg(F.count("*").alias("visits"), F.min(F.struct("visit", "pos")).alias("at")).join(
            broadcast_if_small(needed), "domain").where("visits >= needed")
        return stored(candidates.join(common, ["domain", "length", *keys]).select("domain", "visit", "pos", "length", "at", "visits"), "frequent-paths")

    steps = stored(steps, "visit-steps")
    longest, found = 1, []
    ends = frequent(steps.withColumn("length", F.lit(1)), ["page"])
    while not ends.isEmpty():
        here = Window.partitionBy("visit").orderBy("pos").rowsBetween(0, longest)
        pairs = ends.withColumn("next", F.collect_list(F.struct("pos", "at")).over(here)).selectExpr(
            "domain", "visit", "pos", "at AS begins", "posexplode(next) AS (more, last)").where("more > 0 AND last.pos = pos + more")
        paths = frequent(pairs.selectExpr("domain", "visit", "pos", f"{longest} + more AS length", "begins", "last.at AS ends"), ["begins", "ends"])
        found.append(paths)
        longest *= 2
        ends = paths.where(F.col("length") == longest)
    if not found:
        return steps.sparkSession.createDataFrame([], "domain string, path array<string>, visits bigint")
    places = found[0]
    for more in found[1:]:
        places = places.unionByName(more)
    named = places.select("domain", "length", "at", "visits").distinct()
    parts = named.selectExpr("at.visit", "explode(array(at.pos, at.pos + 1)) AS pos", "length - 1 AS length", "visits")
    covered = places.join(parts, ["visit", "pos", "length", "visits"]).select("length", "at").distinct()
    kept = named.join(covered, ["length", "at"], "left_anti").selectExpr("domain", "at", "length", "visits", "at.visit AS visit")
    spelt = kept.join(steps.select("visit", "pos", "page"), "visit").where("pos BETWEEN at.pos AND at.pos + length - 1")
    return spelt.groupBy("domain", "at", "length", "visits").agg(F.array_sort(F.collect_list(F.struct("pos", "page"))).alias("steps")).selectExpr(
        "domain", "steps.page AS path", "visits")


# ---------------------------------------------------------------------------------------------
# Central pages.

DAMPING = 0.85
MOVES_IN_TASK = 1_000_000  # sites with more distinct moves are ranked by joins instead of in one task


def page_ranks(steps: DataFrame, tolerance: float = 1e-12, moves_in_task: int = MOVES_IN_TASK) -> DataFrame:
    """(domain, page, rank, moves_in) by the moves between the pages of each site.

    A page passes its rank on in proportion to its moves; one that no move leaves passes it to all pages. Iteration
    ends when a round changes the ranks of a site by less than `tolerance` in sum.
    """
    steps = stored(steps, "visit-steps")
    in_order = Window.partitionBy("visit").orderBy("pos")
    moves = stored(steps.select("domain", "page", F.lead("page").over(in_order).alias("to")).groupBy("domain", "page", "to").agg(
        F.count("*").alias("n")), "page-moves")  # a visit's last step moves to NULL
    sizes = moves.groupBy("domain").agg(F.count("*").alias("moves"))
    large = stored(sizes.where(F.col("moves") > moves_in_task).select("domain"), "large-sites")
    small = moves.join(broadcast_if_small(large), "domain", "left_anti").groupBy("domain").applyInPandas(
        lambda site: _rank_site(site, tolerance), "domain string, page string, rank double, moves_in bigint")
    return small if large.isEmpty() else small.unionByName(_rank_by_joins(moves.join(broadcast_if_small(large), "domain", "left_semi"), tolerance))


def _rank_site(site: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    pages, source = np.unique(site["page"].to_numpy(str), return_inverse=True)
    left = site["to"].notna().to_numpy()
    source, n = source[left], site["n"].to_numpy("float64")[left]
    target = np.searchsorted(pages, site["to"].to_numpy()[left].astype(str))
    out = np.bincount(source, n, len(pages))
    share, rank = n / out[source], np.full(len(pages), 1 / len(pages))
    while True:
        passed = np.bincount(target, rank[source] * share, len(pages)) + rank[out == 0].sum() / len(pages)
        new = (1 - DAMPING) / len(pages) + DAMPING * passed
        change, rank = np.abs(new - rank).sum(), new
        if change < tolerance:
            return pd.DataFrame({"domain": site["domain"].iloc[0], "page": pages, "rank": rank, "moves_in": np.bincount(target, n, len(pages)).astype("int64")})


def _rank_by_joins(moves: DataFrame, tolerance: float, rounds_per_step: int = 5) -> DataFrame:
    real = moves.where("to IS NOT NULL")
    out = real.groupBy("domain", "page").agg(F.sum("n").alias("out"))
    shares = stored(real.join(out, ["domain", "page"]).selectExpr("domain", "page", "to", "n / out AS share"), "move-shares")
    pages = moves.select("domain", "page").distinct()
    pages = stored(pages.join(pages.groupBy("domain").agg(F.count("*").alias("size")), "domain").join(out, ["domain", "page"], "left").join(
        real.groupBy("domain", F.col("to").alias("page")).agg(F.sum("n").alias("moves_in")), ["domain", "page"], "left"), "ranked-pages")
    ranks, change = pages.selectExpr("*", "1D / size AS rank", "0D AS last"), None
    while change is None or change >= tolerance:
        for _ in range(rounds_per_step):
            passed = shares.join(ranks.select("domain", "page", "rank"), ["domain", "page"]).groupBy("domain", F.col("to").alias("page")).agg(
                F.sum(F.expr("rank * share")).alias("passed"))
            stuck = ranks.groupBy("domain").agg(F.sum(F.expr("if(out IS NULL, rank, 0D)")).alias("stuck"))
            ranks = ranks.join(passed, ["domain", "page"], "left").join(stuck, "domain").selectExpr(
                *pages.columns, f"{1 - DAMPING}D / size + {DAMPING}D * (coalesce(passed, 0D) + stuck / size) AS rank", "rank AS last")
        ranks = stored(ranks, "page-ranks")
        change = ranks.groupBy("domain").agg(F.sum(F.expr("abs(rank - last)")).alias("change")).agg(F.max("change")).first()[0]
    return ranks.selectExpr("domain", "page", "rank", "coalesce(moves_in, 0L) AS moves_in")


# ---------------------------------------------------------------------------------------------
# Shared audiences.

def audience_overlap(clicks: DataFrame, sample: int = 4096) -> DataFrame:
    """(site_a, site_b, common, either): estimated visitors that two sites share, and that either has.

    Each site keeps the `sample` visitors with the smallest hashes. Two sites can be compared below the smaller
    of their limits, where both are complete: the share of common visitors there, scaled up, is theirs. The
    standard error is below 0.5 / sqrt(sample) of `either`; sites with fewer visitors are exact. Only sites that
    share a kept visitor are paired, and a busy site adds no more rows than its sample.
    """
    audience = stored(clicks.where("visitor IS NOT NULL AND domain IS NOT NULL").select("domain", "visitor").distinct(), "site-visitors")
    sizes = audience.groupBy("domain").agg(F.count("*").alias("visitors"))
    ranked = audience.withColumn("hash", F.xxhash64("visitor")).withColumn(
        "place", F.row_number().over(Window.partitionBy("domain").orderBy("hash", "visitor")))
    kept = ranked.where(F.col("place") <= sample)
    limits = kept.groupBy("domain").agg(F.max("hash").alias("limit")).join(sizes, "domain").selectExpr(
        "domain", "visitors", f"if(visitors > {sample}, limit, {(1 << 63) - 1}L) AS limit")
    kept = stored(kept.join(broadcast_if_small(limits), "domain").select("domain", "visitor", "hash", "visitors", "limit"), "kept-visitors")
    a, b = (kept.select("visitor", "hash", *[F.col(c).alias(f"{c}_{side}") for c in ("domain", "visitors", "limit")]) for side in "ab")
    shared = a.join(b, ["visitor", "hash"]).where("domain_a < domain_b AND hash <= least(limit_a, limit_b)")
    counts = shared.groupBy("domain_a", "domain_b", "visitors_a", "visitors_b", "limit_a", "limit_b").agg(F.count("*").alias("n"))
    covered = f"if(least(limit_a, limit_b) = {(1 << 63) - 1}L, 1D, (least(limit_a, limit_b) + {float(1 << 63)}D) / {float(1 << 64)}D)"
    common = f"greatest(1L, least(visitors_a, visitors_b, cast(round(n / {covered}) AS bigint)))"
    return counts.selectExpr("domain_a AS site_a", "domain_b AS site_b", f"{common} AS common", f"visitors_a + visitors_b - {common} AS either")
