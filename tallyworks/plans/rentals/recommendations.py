"""Film recommendations based on the rental history of all customers.

Each film's popularity is split across its categories (``shelf``) by a category weight (``part``). In this mixture
model, every customer has one latent preferred category. They rent from it with probability ``loyalty``, and
otherwise from the full catalogue, in both cases in proportion to the films' popularity there. Popularity and
loyalty are estimated from all customers, and Bayes' rule gives the posterior over each customer's preferred
category from their own history. A film's category weights start out uniform and are re-estimated once from the
posteriors of the customers who rented it.

The ranking within a category is the same for all customers. Candidate generation therefore starts with the top
k + seen films from the global ranking and from each category in the customer's history, and scores every candidate
across all of its categories. The first unscanned entries give a lower bound (``floor``) that k candidates reach,
and an upper bound (``ceiling``) on the score of all other films. Candidates below the lower bound are pruned before
the shuffle. The scan depth grows for each customer until no unscanned film can enter their top k, so the result
is identical to scoring every film.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.expansion import replicate_rows
from tallyworks.operators.joins import count_children, skew_join, semi_join
from tallyworks.operators.ordering import with_preceding_sum
from tallyworks.operators.ranking import top_k
from tallyworks.plans.rentals.tables import with_film
from tallyworks.session import measured_broadcasts, settings
from tallyworks.sources.folders import materialize, release, scratch_scope

# The shelf column holds a category id, or one of these sentinels for uncategorized films and the full catalogue.
UNSORTED, WHOLE_SHOP = "none", "all"

# Cap the estimate: even the most loyal customers are assumed to sometimes rent outside their preferred category.
MAX_LOYALTY = 0.95

# The scan depth is multiplied by this factor on each iteration.
_DEPTH_GROWTH_FACTOR = 4

# Nearly all lookups hit the top of the rankings, so those rows are broadcast, up to this many in total.
TOP_ENTRIES = 1 << 15

# Every step is materialized, so its shuffle files can be cleaned up as soon as it finishes.
_RECOMMENDER_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _uniform_category_weights() -> Column:
    """Build a sorted array of a film's categories, each with an equal weight in ``part``."""
    category_ids = F.sort_array(F.col("categories.category_id").cast("array<string>"))
    categories = F.when(F.size(category_ids) > 0, category_ids).otherwise(
        F.array(F.lit(UNSORTED))
    )
    return F.transform(
        categories,
        lambda x: F.struct(x.alias("shelf"), (1 / F.size(categories)).alias("part")),
    )


def _with_popularity(stocked_films: DataFrame, history: DataFrame) -> DataFrame:
    """Add each film's share of all interactions. Add-one smoothing gives unrented films a nonzero probability."""
    counts = materialize(
        count_children(stocked_films, history, ["film_id"], {"picks": F.count("*")})
    )
    smoothed_total = counts.agg(F.sum(F.col("picks") + 1)).first()[0] or 1
    return counts.select(
        "film_id", "parts", ((F.col("picks") + 1) / smoothed_total).alias("popularity")
    )


def _build_customer_preferences(films: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per customer, rented film and category, with its ``part`` and the category's ``share``."""
    category_weights = skew_join(
        films.select("film_id", F.inline("parts")),
        _compute_category_shares(films),
        ["shelf"],
        spread_by=["film_id"],
    )
    return materialize(
        skew_join(history, category_weights, ["film_id"], spread_by=["customer_id"])
    )


def _compute_category_shares(films: DataFrame) -> DataFrame:
    category_weights = films.select("popularity", F.inline("parts"))
    return category_weights.groupBy("shelf").agg(
        F.sum(F.col("popularity") * F.col("part")).alias("share")
    )


def _estimate_loyalty(preferences: DataFrame, films: DataFrame) -> float:
    """Estimate loyalty from the category overlap between pairs of films rented by the same customer.

    Both films come from the preferred category with probability loyalty squared, and otherwise overlap by chance.
    Multi-category films overlap only partially in either case, so the estimate is conservative.
    """
    per_category = preferences.groupBy("customer_id", "shelf").agg(
        F.sum("part").alias("all"), F.sum(F.col("part") ** 2).alias("same_film")
    )
    film_count = F.round(F.sum("all"))
    overlap = F.try_divide(
        F.sum(F.col("all") ** 2 - F.col("same_film")), film_count * (film_count - 1)
    )
    observed = (
        per_category.groupBy("customer_id")
        .agg(overlap.alias("overlap"))
        .agg(F.avg("overlap"))
        .first()[0]
    )
    baseline = (
        _compute_category_shares(films).agg(F.sum(F.col("share") ** 2)).first()[0]
    )
    if observed is None or observed <= baseline or math.isclose(baseline, 1):
        return 0.0
    return min(MAX_LOYALTY, math.sqrt((observed - baseline) / (1 - baseline)))


def _build_customer_profiles(
    preferences: DataFrame, customers: DataFrame, loyalty: float
) -> DataFrame:
    """Build per-customer maps from each rented category to its affinity (``leaning``) and film count (``seen``).

    Affinity is the ratio of the posterior to the prior probability that a category is the preferred one. The
    ``WHOLE_SHOP`` entry holds the default affinity for all other categories and the customer's total film count.
    """
    log_likelihood_ratio = F.sum(
        F.log1p(loyalty / (1 - loyalty) * F.col("part") / F.col("share"))
    )
    category_stats = preferences.groupBy("customer_id", "shelf").agg(
        F.max("share").alias("share"),
        log_likelihood_ratio.alias("evidence"),
        F.count("*").alias("seen"),
        F.sum("part").alias("all"),
    )
    defaults = customers.selectExpr(
        "*", f"'{WHOLE_SHOP}' AS shelf", "0D AS share", "0D AS evidence", "0D AS all"
    )
    stats_array = F.sort_array(
        F.collect_list(F.struct("shelf", "share", "evidence", "seen"))
    )
    per_customer = (
        category_stats.unionByName(defaults, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            stats_array.alias("known"),
            F.max("evidence").alias("strongest"),
            F.round(F.sum("all")).alias("films"),
        )
    )

    def relative_likelihood(log_ratio: Column) -> Column:
        """Subtract the maximum before exponentiating, since a long history would otherwise overflow a double."""
        return F.exp(log_ratio - F.col("strongest"))

    baseline = relative_likelihood(F.lit(0.0))
    normalizer = F.aggregate(
        "known",
        baseline,
        lambda acc, x: acc + x.share * (relative_likelihood(x.evidence) - baseline),
    )
    affinities = F.transform(
        "known", lambda x: relative_likelihood(x.evidence) / normalizer
    )
    seen_counts = F.transform(
        "known",
        lambda x: F.when(x.shelf == WHOLE_SHOP, F.col("films")).otherwise(x.seen),
    )
    maps = [
        F.map_from_arrays("known.shelf", values) for values in (affinities, seen_counts)
    ]
    return materialize(
        per_customer.select("customer_id", *maps).toDF("customer_id", "leaning", "seen")
    )


def _with_learned_category_weights(
    films: DataFrame, preferences: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Re-estimate each film's category weights from its renters' posteriors. The prior weights count as one renter."""
    posterior = F.col("share") * F.col("leaning")[F.col("shelf")]
    posteriors = preferences.join(profiles, "customer_id").select(
        "film_id", "shelf", posterior.alias("part")
    )
    totals = (
        posteriors.union(films.select("film_id", F.inline("parts")))
        .groupBy("film_id", "shelf")
        .agg(F.sum("part"))
    )
    weights = F.sort_array(F.collect_list(F.struct("shelf", "part")))
    per_film = (
        totals.toDF(*posteriors.columns)
        .groupBy("film_id")
        .agg(weights.alias("parts"), F.sum("part").alias("all"))
    )
    normalized = F.transform(
        "parts", lambda x: x.withField("part", x.part / F.col("all"))
    )
    return materialize(
        films.drop("parts").join(
            per_film.select("film_id", normalized.alias("parts")), "film_id"
        )
    )


def _build_popularity_rankings(films: DataFrame) -> DataFrame:
    """Rank films per category and globally by weighted popularity (``weight``). Ranks are zero-based."""
    global_entry = F.struct(F.lit(WHOLE_SHOP).alias("shelf"), F.lit(1.0).alias("part"))
    entries = films.select("*", F.inline(F.array_append("parts", global_entry)))
    weight = F.col("popularity") * F.col("part")
    rankings = with_preceding_sum(
        entries, ["shelf"], [F.desc(weight), "film_id"], F.lit(1), "rank"
    )
    return materialize(
        rankings.select(
            "shelf", "rank", "film_id", "popularity", "parts", weight.alias("weight")
        )
    )


def _lift(affinity: Column, loyalty: float) -> Column:
    return 1 - loyalty + loyalty * affinity


def _add_tolerance(score: Column) -> Column:
    """Add a small tolerance to a score to allow for ties and rounding error."""
    return (score + F.col("popularity") * 1e-9) * (1 + 1e-9)


def _compute_scan_depths(profiles: DataFrame, depth: Column) -> DataFrame:
    """Explode each profile into one row per category, with the ``depth`` to scan in that category's ranking."""
    other_columns = [name for name in profiles.columns if name != "seen"]
    return profiles.select(
        *other_columns, F.explode("seen").alias("shelf", "seen")
    ).withColumn("depth", depth)


def _get_next_unscanned_weights(
    rankings: DataFrame, broadcast_depth: int, profiles: DataFrame, depth: Column
) -> DataFrame:
    """Return the ``weight`` of the first entry past the scan depth for each customer and ranking."""
    lookups = _compute_scan_depths(profiles, depth).select(
        "customer_id", "shelf", F.col("depth").alias("rank")
    )
    weights = rankings.select("shelf", "rank", "weight")
    in_broadcast = F.col("rank") < broadcast_depth
    unscanned = lookups.join(
        F.broadcast(weights.filter(in_broadcast)), ["shelf", "rank"]
    )
    if lookups.filter(~in_broadcast).isEmpty():
        return unscanned
    return unscanned.unionByName(
        skew_join(
            lookups.filter(~in_broadcast),
            weights,
            ["shelf", "rank"],
            spread_by=["customer_id"],
        )
    )


def _with_score_bounds(
    profiles: DataFrame, unscanned: DataFrame, loyalty: float
) -> DataFrame:
    """Tighten the top-k lower bound (``floor``) and add an upper bound (``ceiling``) for any unscanned films.

    In every ranking, k unseen films have at least the weight of the first unscanned entry, and no unscanned film
    exceeds it. The upper bound takes that weight from the global ranking and greedily allocates it to the
    customer's categories in descending order of affinity, up to each category's limit.
    """
    limits = unscanned.groupBy("customer_id").agg(
        F.collect_list(F.struct("shelf", "weight")).alias("limits"),
        F.max(F.when(F.col("shelf") == WHOLE_SHOP, F.col("weight"))).alias(
            "popularity"
        ),
    )
    affinity = F.col("leaning")
    popularity = F.col("popularity")

    def allocate_weight(acc: Column, category: Column) -> Column:
        allocated = F.least(acc.left, category.weight)
        bound = acc.bound + loyalty * allocated * category.leaning
        return F.struct((acc.left - allocated).alias("left"), bound.alias("bound"))

    categories = F.transform(
        "limits",
        lambda x: F.struct(
            affinity[x.shelf].alias("leaning"), x.weight.alias("weight")
        ),
    )
    initial = F.struct(
        popularity.alias("left"), ((1 - loyalty) * popularity).alias("bound")
    )
    upper_bound = _add_tolerance(
        F.aggregate(F.sort_array(categories, asc=False), initial, allocate_weight).bound
    )
    lower_bound = F.array_max(
        F.transform("limits", lambda x: x.weight * _lift(affinity[x.shelf], loyalty))
    )
    bounds = {
        "floor": F.greatest("floor", lower_bound, F.lit(0.0)),
        "ceiling": upper_bound,
    }
    return materialize(
        profiles.join(limits, "customer_id", "left")
        .withColumns(bounds)
        .drop("limits", "popularity")
    )


def _score_entries(entries: DataFrame, loyalty: float) -> DataFrame:
    """Compute each ranking entry's ``score`` and keep those that reach the customer's lower bound."""
    affinity = F.col("leaning")
    popularity = F.col("popularity")
    lower_bound = F.col("floor")

    def add_affinity(acc: Column, category: Column) -> Column:
        return acc + category.part * F.coalesce(
            affinity[category.shelf], affinity[WHOLE_SHOP]
        )

    # Prune early: most entries miss the lower bound even with all remaining weight in the highest-affinity category.
    entry_weight = F.when(F.col("shelf") == WHOLE_SHOP, 0.0).otherwise(F.col("weight"))
    candidates = entries.filter(
        _add_tolerance(
            entry_weight * F.col("lift")
            + (popularity - entry_weight) * F.col("most_lift")
        )
        >= lower_bound
    )
    # Round so that floating-point summation order does not break ties between films.
    score = (
        F.rint(_lift(F.aggregate("parts", F.lit(0.0), add_affinity), loyalty) * 1e10)
        / 1e10
        * popularity
    )
    # Without the explode, Spark would inline the score expression into the filter below and evaluate it twice.
    scored = candidates.select(
        "customer_id",
        "film_id",
        popularity,
        lower_bound,
        F.explode(F.array(score)).alias("score"),
    )
    return scored.filter(_add_tolerance(F.col("score")) >= lower_bound).select(
        "customer_id", "film_id", "score"
    )


def _generate_candidates(
    rankings: DataFrame,
    broadcast_depth: int,
    profiles: DataFrame,
    depth: Column,
    loyalty: float,
) -> DataFrame:
    """Score the top ``depth`` films of each ranking per customer, keeping those that reach the lower bound."""
    lifts = {
        "lift": _lift(F.col("leaning")[F.col("shelf")], loyalty),
        "most_lift": _lift(F.array_max(F.map_values("leaning")), loyalty),
    }
    depths = _compute_scan_depths(profiles, depth)
    join_keys = ["shelf", "rank"]
    ranks = F.explode(
        F.sequence(F.lit(0), F.least("depth", F.lit(broadcast_depth)) - 1)
    )
    top_entries = F.broadcast(rankings.filter(F.col("rank") < broadcast_depth))
    candidates = _score_entries(
        depths.withColumns(lifts)
        .withColumn("rank", ranks)
        .join(top_entries, join_keys),
        loyalty,
    )
    deep_scans = depths.filter(F.col("depth") > broadcast_depth).select(
        "customer_id", "shelf", "depth"
    )
    if deep_scans.isEmpty():
        return candidates
    lookups = replicate_rows(
        deep_scans, ["customer_id", "shelf"], "depth", "rank"
    ).filter(F.col("rank") >= broadcast_depth)
    tail_entries = skew_join(
        lookups, rankings, join_keys, spread_by=["customer_id"]
    ).join(profiles, "customer_id")
    return candidates.union(_score_entries(tail_entries.withColumns(lifts), loyalty))


def _select_top_k_unseen(
    candidates: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top k candidates by score, excluding films they have already rented."""
    keys = ["customer_id", "film_id"]
    unseen = (
        candidates.groupBy(keys)
        .agg(F.max("score").alias("score"))
        .join(history, keys, "anti")
    )
    top_films = top_k(unseen, [F.desc("score"), "film_id"], k, ["customer_id"])
    return materialize(top_films.select("customer_id", "place", "film_id", "score"))


def _filter_unresolved_profiles(profiles: DataFrame, last: DataFrame) -> DataFrame:
    """Keep profiles where an unscanned film could reach the k-th score in ``last``, which becomes their ``floor``."""
    # Customers with no category preference follow the global ranking exactly, including ties.
    has_preference = F.array_max(F.map_values("leaning")) > F.col("leaning")[WHOLE_SHOP]
    is_unresolved = F.isnull("score") | (
        has_preference & (F.col("score") <= F.col("ceiling"))
    )
    joined = profiles.filter(F.isnotnull("ceiling")).join(last, "customer_id", "left")
    return materialize(
        joined.filter(is_unresolved).selectExpr(
            "customer_id", "leaning", "seen", "score AS floor"
        )
    )


def _search_top_k(
    films: DataFrame, profiles: DataFrame, history: DataFrame, k: int, loyalty: float
) -> DataFrame:
    """Find each customer's exact top k films, increasing the scan depth only as far as needed."""
    rankings = _build_popularity_rankings(films)
    results = []
    broadcast_depth = TOP_ENTRIES // max(1, rankings.filter("rank = 0").count())
    profiles = profiles.filter(F.isnotnull("customer_id")).withColumn(
        "floor", F.lit(0.0)
    )
    while not results or not profiles.isEmpty():
        with scratch_scope() as retained:
            if results:
                retained.append(
                    history := materialize(
                        semi_join(history, profiles, ["customer_id"])
                    )
                )
            depth = (F.col("seen") + k).cast("bigint") * _DEPTH_GROWTH_FACTOR ** len(
                results
            )
            profiles = _with_score_bounds(
                profiles,
                _get_next_unscanned_weights(rankings, broadcast_depth, profiles, depth),
                loyalty,
            )
            top_films = _select_top_k_unseen(
                _generate_candidates(
                    rankings, broadcast_depth, profiles, depth, loyalty
                ),
                history,
                k,
            )
            profiles = _filter_unresolved_profiles(
                profiles, top_films.filter(F.col("place") == k)
            )
            retained.extend([top_films, profiles])
        results.append(top_films.join(profiles, "customer_id", "anti"))
    release(rankings)
    return materialize(reduce(lambda acc, df: acc.union(df), results))


def recommend(
    rentals: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    k: int = 10,
    loyalty: float | None = None,
) -> DataFrame:
    """Recommend the top k stocked films for each customer with a rental, excluding films they have already rented.

    ``score`` is the model's probability that the film is their next rental; ties go to the lower film id.
    ``loyalty`` is estimated from the data unless provided; 0 ranks by popularity alone.
    """
    spark = rentals.sparkSession
    with measured_broadcasts(spark), settings(
        spark, _RECOMMENDER_SPARK_CONF
    ), scratch_scope() as retained:
        rented_films = with_film(
            rentals.select("customer_id", "inventory_id"),
            inventory,
            films.select("film_id"),
        )
        history = materialize(rented_films.select("customer_id", "film_id").distinct())
        customers = rentals.select("customer_id").distinct()
        stocked_films = films.join(inventory.select("film_id").distinct(), "film_id")
        films = _with_popularity(
            stocked_films.select("film_id", _uniform_category_weights().alias("parts")),
            history,
        )
        preferences = _build_customer_preferences(films, history)
        if loyalty is None:
            loyalty = _estimate_loyalty(preferences, films)
        films = _with_learned_category_weights(
            films,
            preferences,
            _build_customer_profiles(preferences, customers, loyalty),
        )
        profiles = _build_customer_profiles(
            _build_customer_preferences(films, history), customers, loyalty
        )
        retained.append(_search_top_k(films, profiles, history, k, loyalty))
    return retained[0]


def hit_rate(
    recommendations: DataFrame, holdout_rentals: DataFrame, inventory: DataFrame
) -> float | None:
    """Return the fraction of returning customers with recommendations who rented a recommended film."""
    predicted = materialize(recommendations.select("customer_id", "film_id"))
    actual = materialize(
        skew_join(holdout_rentals, inventory, ["inventory_id"])
        .select(predicted.columns)
        .distinct()
    )
    returning = (
        predicted.select("customer_id")
        .distinct()
        .join(actual.select("customer_id").distinct(), "customer_id")
    )
    hits = actual.join(predicted, predicted.columns).select("customer_id").distinct()
    return (
        hits.count() / returning_count
        if (returning_count := returning.count())
        else None
    )
