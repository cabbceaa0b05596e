"""Peer comparison: unlever, relever, summarise and blend.

Peer betas are unlevered with each peer's own tax rate and debt-to-equity
and relevered to the target's capital structure (Hamada, 1972):
``asset = beta / (1 + (1 - tax) * D/E)`` and
``relevered = asset * (1 + (1 - target tax) * target D/E)``.
Everything is keyed by study, so many studies run in one job; the one-row
target of each study meets its peers through an equi-join on ``study_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.text import first_word
from betaframe.params import DEFAULT_PARAMS, BetaParams


def _relever_factor(tax: F.Column, de: F.Column) -> F.Column:
    return F.lit(1.0) + (F.lit(1.0) - tax) * de


def leverage_profile(members: DataFrame, capital: DataFrame) -> DataFrame:
    """Per member: shares, debt-to-equity, tax rate and relevering factor.

    The capital line must name the member's company exactly.
    """
    return members.join(capital, ["study_id", "company"], "left").select(
        "member_id",
        "study_id",
        "role",
        "series",
        "company",
        "tax_rate",
        "equity_ratio",
        "debt_ratio",
        "debt_to_equity",
        _relever_factor(F.col("tax_rate"), F.col("debt_to_equity")).alias("relever_factor"),
    )


def priced_members(members: DataFrame, betas: DataFrame, capital: DataFrame) -> DataFrame:
    """Members with a weighted beta and a capital line, with both attached."""
    b = betas.filter(F.col("weighted_beta").isNotNull()).select("study_id", "series", "weighted_beta")
    c = capital.select("study_id", "company", "debt_to_equity")
    return members.join(b, ["study_id", "series"]).join(c, ["study_id", "company"])


def asset_betas_all(members: DataFrame, betas: DataFrame, capital: DataFrame) -> DataFrame:
    """Unlevered beta of every member with a beta and a capital line, target included."""
    m = priced_members(members, betas, capital)
    return m.select(
        "member_id",
        "study_id",
        "role",
        "series",
        "weighted_beta",
        "debt_to_equity",
        "tax_rate",
        (F.col("weighted_beta") / _relever_factor(F.col("tax_rate"), F.col("debt_to_equity"))).alias("asset_beta"),
    )


def _target_structure(priced: DataFrame) -> DataFrame:
    """Tax rate and debt-to-equity of each study's target (lowest ordinal if several)."""
    t = priced.filter(F.col("role") == "target")
    return t.groupBy("study_id").agg(
        F.min_by(F.struct("tax_rate", "debt_to_equity"), "ordinal").alias("t")
    ).select("study_id", F.col("t.tax_rate").alias("target_tax"), F.col("t.debt_to_equity").alias("target_de"))


def study_peers(members: DataFrame, betas: DataFrame, capital: DataFrame) -> DataFrame:
    """Each peer's leverage, asset beta and beta relevered to the target.

    A study whose target lacks a weighted beta or a capital line has no rows.

    Returns ``study_id, ordinal, company, series, tax_rate, debt_to_equity,
    original_beta, asset_beta, relevered_beta``.
    """
    return relevered_peers(members, betas, capital).drop("member_id")


def relevered_peers(members: DataFrame, betas: DataFrame, capital: DataFrame) -> DataFrame:
    """The rows of :func:`study_peers` with the ``member_id`` of each peer.

    Returns ``member_id, study_id, ordinal, company, series, tax_rate, debt_to_equity,
    original_beta, asset_beta, relevered_beta``.
    """
    priced = priced_members(members, betas, capital)
    target = _target_structure(priced)
    asset = F.col("weighted_beta") / _relever_factor(F.col("tax_rate"), F.col("debt_to_equity"))
    return (
        priced.filter(F.col("role") == "peer")
        .join(target, "study_id")
        .withColumn("asset_beta", asset)
        .withColumn("relevered_beta", F.col("asset_beta") * _relever_factor(F.col("target_tax"), F.col("target_de")))
        .select(
            "member_id",
            "study_id",
            "ordinal",
            "company",
            "series",
            "tax_rate",
            "debt_to_equity",
            F.col("weighted_beta").alias("original_beta"),
            "asset_beta",
            "relevered_beta",
        )
    )


def relever_ratio(members: DataFrame, betas: DataFrame, capital: DataFrame) -> DataFrame:
    """What a peer's own beta is multiplied by to relever it to the target: ``study_id, series, ordinal, ratio``."""
    priced = priced_members(members, betas, capital)
    factor = _relever_factor(F.col("target_tax"), F.col("target_de")) / _relever_factor(F.col("tax_rate"), F.col("debt_to_equity"))
    peers = priced.filter(F.col("role") == "peer").join(_target_structure(priced), "study_id")
    return peers.select("study_id", "series", "ordinal", factor.alias("ratio"))


def peer_stats(peers: DataFrame, keys: tuple[str, ...] = ("study_id",)) -> DataFrame:
    """Industry statistics of the peers of each study (or other ``keys``), each peer counting once.

    The median is exact (the mean of the two middle values for an even
    count) and the deviation is the population form.

    Returns ``study_id, n_peers, mean_asset_beta, mean_relevered_beta,
    median_relevered_beta, std_relevered_beta``.
    """
    return peers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_peers"),
        F.avg("asset_beta").alias("mean_asset_beta"),
        F.avg("relevered_beta").alias("mean_relevered_beta"),
        F.median("relevered_beta").alias("median_relevered_beta"),
        F.stddev_pop("relevered_beta").alias("std_relevered_beta"),
    )


def target_betas(members: DataFrame, betas: DataFrame) -> DataFrame:
    """The target's series and weighted beta per study that has one."""
    t = members.filter(F.col("role") == "target").select("study_id", "series", "ordinal")
    return (
        t.join(betas.filter(F.col("weighted_beta").isNotNull()), ["study_id", "series"])
        .groupBy("study_id")
        .agg(F.min_by(F.struct("series", "weighted_beta"), "ordinal").alias("t"))
        .select("study_id", F.col("t.series").alias("target_series"), F.col("t.weighted_beta").alias("own"))
    )


def _blend(own: F.Column, peer: F.Column, w: F.Column, peer_w: F.Column) -> F.Column:
    # The target's own beta is used as is at full weight, so a missing peer
    # mean cannot erase it.
    return F.when(w == 1.0, own).otherwise(w * own + peer_w * peer)


def study_blends(targets: DataFrame, stats: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """The recommended blends of the target's own beta and the peer mean.

    ``premium_pct`` is each blend's percent difference from the target's own
    beta. Returns ``study_id, approach, target_weight, beta, premium_pct,
    is_recommended, position``.
    """
    weights = F.array(
        *[
            F.struct(
                F.lit(name).alias("approach"),
                F.lit(float(w)).alias("w"),
                F.lit(round(1.0 - w, 12)).alias("peer_w"),
                F.lit(i + 1).alias("position"),
            )
            for i, (name, w) in enumerate(params.blend_weights)
        ]
    )
    base = targets.join(stats.select("study_id", F.col("mean_relevered_beta").alias("peer")), "study_id", "left")
    out = base.select("study_id", "own", "peer", F.explode(weights).alias("b"))
    beta = _blend(F.col("own"), F.col("peer"), F.col("b.w"), F.col("b.peer_w"))
    return out.select(
        "study_id",
        F.col("b.approach").alias("approach"),
        F.col("b.w").alias("target_weight"),
        beta.alias("beta"),
        F.when(F.col("own") != 0, (beta / F.col("own") - F.lit(1.0)) * F.lit(100.0)).alias("premium_pct"),
        (F.col("b.approach") == params.recommended).alias("is_recommended"),
        F.col("b.position").alias("position"),
    )


def peer_group_betas(
    peer_groups: DataFrame,
    studies: DataFrame,
    members: DataFrame,
    relevered: DataFrame,
    targets: DataFrame,
    params: BetaParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Each study's target valued against each of its alternative peer sets.

    ``peer_groups`` (study_id, peer_group, member_id) lists the sets; entries
    that repeat, or that are no peer of the study, do not count. ``relevered``
    comes from :func:`relevered_peers`. Every set of an existing study has a
    row; what cannot be computed is null.

    Returns ``study_id, peer_group, n_listed, target_beta``, the columns of
    :func:`peer_stats`, ``recommended_beta, premium_pct``.
    """
    keys = ("study_id", "peer_group")
    entries = peer_groups.select(*keys, "member_id").distinct().join(studies.select("study_id"), "study_id", "left_semi")
    peers = members.filter(F.col("role") == "peer").select("study_id", "member_id", F.lit(True).alias("is_peer"))
    entries = entries.join(peers, ["study_id", "member_id"], "left")
    listed = entries.groupBy(*keys).agg(F.count("is_peer").alias("n_listed"))
    stats = peer_stats(entries.filter("is_peer").join(relevered, ["study_id", "member_id"]), keys)
    weight = dict(params.blend_weights)[params.recommended]
    own = F.col("own")
    beta = _blend(own, F.col("mean_relevered_beta"), F.lit(weight), F.lit(round(1.0 - weight, 12)))
    return (
        listed.join(targets, "study_id", "left")
        .join(stats, list(keys), "left")
        .withColumn("recommended_beta", beta)
        .select(
            *keys,
            "n_listed",
            own.alias("target_beta"),
            F.coalesce("n_peers", F.lit(0)).cast("bigint").alias("n_peers"),
            "mean_asset_beta",
            "mean_relevered_beta",
            "median_relevered_beta",
            "std_relevered_beta",
            "recommended_beta",
            F.when(own != 0, (F.col("recommended_beta") / own - F.lit(1.0)) * F.lit(100.0)).alias("premium_pct"),
        )
    )


def blend_weight_sweep(targets: DataFrame, stats: DataFrame, steps: int = 20) -> DataFrame:
    """Blended beta for target weights 0, 1/steps, .., 1 per study."""
    base = targets.join(stats.select("study_id", F.col("mean_relevered_beta").alias("peer")), "study_id", "left")
    grid = base.select("study_id", "own", "peer", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("i"))
    w = F.col("i").cast("double") / F.lit(float(steps))
    peer_w = F.col("i_rev").cast("double") / F.lit(float(steps))
    return (
        grid.withColumn("target_weight", w)
        .withColumn("i_rev", F.lit(steps) - F.col("i"))
        .select("study_id", "target_weight", _blend(F.col("own"), F.col("peer"), F.col("target_weight"), peer_w).alias("beta"))
    )


def relever_sensitivity(
    members: DataFrame, betas: DataFrame, capital: DataFrame, peers: DataFrame, grid_max: int = 15, grid_step: float = 0.1
) -> DataFrame:
    """Peers' mean relevered beta if the target's debt-to-equity took each grid value.

    The grid is 0, 0.1, .., 1.5; ``is_actual`` marks the grid value nearest
    the target's actual debt-to-equity (the lower one on a tie).
    """
    target = _target_structure(priced_members(members, betas, capital))
    scale = round(1.0 / grid_step)
    g = F.col("k").cast("double") / F.lit(float(scale))
    per_g = (
        peers.select("study_id", "asset_beta")
        .join(target, "study_id")
        .select("study_id", "asset_beta", "target_tax", "target_de", F.explode(F.sequence(F.lit(0), F.lit(grid_max))).alias("k"))
        .withColumn("target_de_grid", g)
        .groupBy("study_id", "target_de_grid", "target_de")
        .agg(F.avg(F.col("asset_beta") * _relever_factor(F.col("target_tax"), F.col("target_de_grid"))).alias("mean_relevered_beta"))
    )
    nearest = Window.partitionBy("study_id").orderBy(F.abs(F.col("target_de_grid") - F.col("target_de")), F.col("target_de_grid"))
    return per_g.withColumn("is_actual", F.row_number().over(nearest) == 1).select(
        "study_id", F.col("target_de_grid").alias("target_de"), "mean_relevered_beta", "is_actual"
    )


def peer_histogram(peers: DataFrame, bins: int = 6) -> DataFrame:
    """Equal-width bins of each study's relevered peer betas, empty bins kept.

    Bin b covers [lo + (b-1)w, lo + bw), the last one including the maximum;
    when all betas are equal the range is widened by 0.5 on each side.
    """
    rng = peers.groupBy("study_id").agg(F.min("relevered_beta").alias("mn"), F.max("relevered_beta").alias("mx"))
    rng = rng.select(
        "study_id",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    x = F.col("relevered_beta")
    bin_of = F.lit(1)
    for k in range(1, bins):
        edge = F.col("lo") + F.lit(float(k)) * F.col("w")
        bin_of = bin_of + (x >= edge).cast("int")
    counts = peers.select("study_id", "relevered_beta").join(rng, "study_id").groupBy("study_id", bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    all_bins = rng.select("study_id", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counts, ["study_id", "bin"], "left").select(
        "study_id",
        "bin",
        (F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def peer_comparison(peers: DataFrame) -> DataFrame:
    """Original against relevered beta per peer, labeled by its name's first word."""
    pairs = F.array(
        F.struct(F.lit("original").alias("measure"), F.col("original_beta").alias("beta")),
        F.struct(F.lit("relevered").alias("measure"), F.col("relevered_beta").alias("beta")),
    )
    return peers.select("study_id", "company", F.explode(pairs).alias("m")).select(
        "study_id", "company", first_word(F.col("company")).alias("label"), "m.measure", "m.beta"
    )


def peer_usage(members: DataFrame, peers: DataFrame) -> DataFrame:
    """Per ticker: studies listing it as target or peer, and where it is used."""
    listed = members.groupBy("series").agg(
        F.count_distinct(F.when(F.col("role") == "target", F.col("study_id"))).alias("n_target"),
        F.count_distinct(F.when(F.col("role") == "peer", F.col("study_id"))).alias("n_peer"),
    )
    used = peers.groupBy("series").agg(
        F.count_distinct("study_id").alias("n_used"), F.avg("relevered_beta").alias("mean_relevered")
    )
    return listed.join(used, "series", "left").select(
        "series", "n_target", "n_peer", F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"), "mean_relevered"
    )


def study_headline(targets: DataFrame, stats: DataFrame, blends: DataFrame, params: BetaParams = DEFAULT_PARAMS) -> DataFrame:
    """One headline row per study: own beta, peer mean, recommended beta and premium."""
    rec = blends.filter(F.col("approach") == params.recommended).select(
        "study_id", F.col("beta").alias("recommended_beta"), "premium_pct"
    )
    return (
        targets.join(stats.select("study_id", "n_peers", F.col("mean_relevered_beta").alias("peer_mean_beta")), "study_id", "left")
        .join(rec, "study_id", "left")
        .select(
            "study_id",
            "target_series",
            F.col("own").alias("target_beta"),
            F.coalesce("n_peers", F.lit(0)).cast("bigint").alias("n_peers"),
            "peer_mean_beta",
            "recommended_beta",
            "premium_pct",
        )
    )
