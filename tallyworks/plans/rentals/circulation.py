"""Reports on rental intervals. Rentals may be heavily skewed towards a single copy or film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_join
from tallyworks.operators.ordering import with_preceding_max, with_preceding_sum
from tallyworks.sources.folders import materialize


def integrity_audit(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame, renters: DataFrame
) -> DataFrame:
    """Run data integrity checks and return one row per rental and ``violation`` that would distort the reports.

    ``copy_still_out`` flags a rental that starts before an earlier rental of the same copy (by date, then id) is
    returned. ``other_rental_id`` is the overlapping rental returned last or still open; ties go to the lower id.
    """
    return_order = F.struct(
        F.isnull("return_date").alias("open"),
        "return_date",
        F.bitwise_not("rental_id").alias("not_id"),
    )
    enriched = with_preceding_max(
        rentals.drop("payments"),
        ["inventory_id"],
        ["rental_date", "rental_id"],
        return_order,
        "held",
    )
    known_films = films.select("film_id", F.lit(True).alias("listed"))
    known_copies = skew_join(
        inventory, known_films, ["film_id"], "left", spread_by=["inventory_id"]
    )
    known_customers = renters.select("customer_id", F.lit(True).alias("enrolled"))
    for lookup, join_key in (
        (known_copies, "inventory_id"),
        (known_customers, "customer_id"),
    ):
        enriched = skew_join(
            enriched,
            lookup,
            [join_key],
            "left",
            spread_by=["rental_id"],
            skewed_like=rentals,
        )
    checks = {
        "copy_still_out": F.col("held.open")
        | (F.col("held.return_date") > F.col("rental_date")),
        "returned_before_rented": F.col("return_date") < F.col("rental_date"),
        "unknown_copy": F.isnull("film_id"),
        "unknown_film": F.isnotnull("film_id") & F.isnull("listed"),
        "unknown_customer": F.isnull("enrolled"),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    overlapping_id = F.when(
        F.col("violation") == "copy_still_out", F.bitwise_not("held.not_id")
    )
    violations = enriched.withColumn("violation", F.explode(failed_checks))
    return violations.select(
        "rental_id",
        "inventory_id",
        "violation",
        overlapping_id.alias("other_rental_id"),
    )


def _compute_running_totals(deltas: DataFrame, key: str) -> DataFrame:
    """Sum ``step`` per key and timestamp, and add the running totals ``before`` and ``after`` each timestamp."""
    net_deltas = materialize(
        deltas.groupBy(key, "instant").agg(F.sum("step").alias("step"))
    )
    running_totals = with_preceding_sum(
        net_deltas, [key], ["instant"], F.col("step"), "before"
    )
    return running_totals.withColumn("after", F.col("before") + F.col("step"))


def stockouts(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each stocked film's ``copies``, peak concurrently rented copies, first peak time and stockout count.

    Rental intervals exclude the return time, and are unbounded if it is null. Overlapping rentals of a copy count
    once, and a copy that is returned and rented again at the same timestamp counts as continuously rented.
    """
    valid_rentals = rentals.filter(
        F.isnull("return_date") | (F.col("return_date") > F.col("rental_date"))
    )
    events = valid_rentals.selectExpr(
        "inventory_id", "stack(2, rental_date, 1, return_date, -1) AS (instant, step)"
    ).dropna()
    transitions = _compute_running_totals(events, "inventory_id").withColumn(
        "step", (F.signum("after") - F.signum("before")).cast("int")
    )
    rented_counts = _compute_running_totals(
        skew_join(
            transitions.filter("step <> 0"),
            inventory,
            ["inventory_id"],
            skewed_like=rentals,
        ),
        "film_id",
    )
    increases = (
        rented_counts.filter("step > 0")
        .groupBy("film_id", "after")
        .agg(F.min("instant").alias("at"), F.count("*").alias("n"))
    )
    peaks = increases.groupBy("film_id").agg(
        F.max(F.struct("after", "at", "n")).alias("peak")
    )
    copy_counts = inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    return copy_counts.join(peaks, "film_id", "left").select(
        "film_id",
        "copies",
        F.coalesce("peak.after", F.lit(0)).alias("peak_out"),
        F.col("peak.at").alias("peak_at"),
        F.when(F.col("peak.after") == F.col("copies"), F.col("peak.n"))
        .otherwise(0)
        .alias("stockouts"),
    )
