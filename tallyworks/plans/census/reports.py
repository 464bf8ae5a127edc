"""Reports for the income study. Rows are unweighted, and string comparisons are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.aggregates import holds_for_all, share
from tallyworks.functions.text import NULL_MARKERS
from tallyworks.operators.cleaning import string_columns
from tallyworks.operators.groups import filter_groups, value_counts
from tallyworks.operators.percentiles import describe
from tallyworks.plans.census.tables import (
    AGE_EDGES,
    AGE_LABELS,
    HIGH_SALARY,
    LOW_SALARY,
    is_high_earner,
    with_age_group,
)

# The lowest ``education_num`` that counts as higher education.
HIGHER_EDUCATION_LEVEL = 11

AGE_GROUPINGS = (("race",), ("sex",), ("race", "sex"))


def _is_male() -> Column:
    return F.col("sex") == "Male"


def _age_where(condition: Column) -> Column:
    return F.when(condition, F.col("age"))


def answer_counts(people: DataFrame) -> DataFrame:
    """Return value counts and shares for every string column, most frequent first."""
    counts = value_counts(people, string_columns(people), ignore=NULL_MARKERS)
    return counts.withColumnsRenamed({"value": "answer", "count": "people"})


def age_by_salary(people: DataFrame) -> DataFrame:
    """Return the mean and sample standard deviation of age per salary class."""
    return (
        people.filter(F.col("salary").isin(HIGH_SALARY, LOW_SALARY))
        .groupBy("salary")
        .agg(
            F.count("age").alias("people"),
            F.avg("age").alias("mean_age"),
            F.stddev_samp("age").alias("std_age"),
        )
    )


def high_earners_educated(
    people: DataFrame, min_level: int = HIGHER_EDUCATION_LEVEL
) -> DataFrame:
    """Report whether all high earners meet a minimum education level, counting lower and unknown levels."""
    education = F.col("education_num")
    return people.filter(is_high_earner()).agg(
        F.count("*").alias("high_earners"),
        F.count_if(education < min_level).alias("below_level"),
        F.count_if(education.isNull()).alias("unknown_level"),
        holds_for_all(education >= min_level).alias("all_educated"),
    )


def age_profile(
    people: DataFrame, groupings: Sequence[Sequence[str]] = AGE_GROUPINGS
) -> DataFrame:
    """Compute age statistics for several grouping sets in one pass. Each set excludes rows with a null key."""
    columns = list(dict.fromkeys(name for grouping in groupings for name in grouping))

    def build_key(grouping: Sequence[str]) -> Column:
        keys = [
            F.when(F.lit(name in grouping), F.col(name)).alias(name) for name in columns
        ]
        null_key_count = sum(F.col(name).isNull().cast("int") for name in grouping)
        return F.struct(
            F.when(null_key_count == 0, "_".join(grouping)).alias("grouped_by"), *keys
        )

    exploded = people.select(
        F.inline(F.array(*map(build_key, groupings))), "age"
    ).filter(F.col("grouped_by").isNotNull())
    age_stats = describe(exploded, "age", ["grouped_by", *columns])
    return age_stats.withColumnsRenamed(
        {name: f"{name}_age" for name in ("mean", "std", "min", "max")}
    )


def high_earners_by_marriage(people: DataFrame) -> DataFrame:
    """Return the count and share of high earners among married and unmarried people, overall and for men."""
    grouped = people.filter(F.col("marital_status").isNotNull()).groupBy(
        F.col("marital_status").startswith("Married").alias("married"),
        _is_male().alias("man"),
    )
    populations = F.when(F.col("man"), F.lit(["all", "men"])).otherwise(F.lit(["all"]))
    return (
        grouped.agg(
            F.count("*").alias("people"),
            F.count_if(is_high_earner()).alias("high_earners"),
        )
        .withColumn("population", F.explode(populations))
        .groupBy("population", "married")
        .agg(
            F.sum("people").alias("people"), F.sum("high_earners").alias("high_earners")
        )
        .withColumn("high_share", F.col("high_earners") / F.col("people"))
    )


def longest_hours(people: DataFrame) -> DataFrame:
    """Return the maximum weekly hours and the number of people and high earners working them."""
    counts = people.groupBy("hours_per_week").agg(
        F.count("*").alias("all"), F.count_if(is_high_earner()).alias("high")
    )
    people_at_max, high_earners_at_max = (
        F.max_by(count_col, "hours_per_week") for count_col in ("all", "high")
    )
    return counts.agg(
        F.max("hours_per_week").alias("max_hours"),
        F.coalesce(people_at_max, F.lit(0)).alias("people"),
        F.coalesce(high_earners_at_max, F.lit(0)).alias("high_earners"),
        (100 * (high_earners_at_max / people_at_max)).alias("percent_high"),
    )


def hours_by_country(people: DataFrame) -> DataFrame:
    """Return mean weekly hours per country, for high earners and for everyone else."""
    return (
        people.filter(F.col("native_country").isNotNull())
        .groupBy("native_country", is_high_earner().alias("high_earner"))
        .agg(F.count("*").alias("people"), F.avg("hours_per_week").alias("mean_hours"))
    )


def high_earners_by_age_group(
    people: DataFrame,
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    """Count high earners per age group, including empty groups, and flag the groups with the highest count."""
    counts = with_age_group(people.filter(is_high_earner()), edges, labels).agg(
        F.array(*[F.count_if(F.col("age_group") == label) for label in labels]).alias(
            "counts"
        )
    )
    top_flags = F.transform("counts", lambda count: count == F.array_max("counts"))
    groups = F.arrays_zip(F.lit(list(labels)), "counts", top_flags)
    return counts.select(F.inline(groups).alias("age_group", "high_earners", "is_top"))


def occupation_sizes(people: DataFrame) -> DataFrame:
    """Return the headcount per occupation, with the two metrics that ``young_busy_occupations`` filters on."""
    return (
        people.filter(F.col("occupation").isNotNull())
        .groupBy("occupation")
        .agg(
            F.count("*").alias("people"),
            F.avg("age").alias("mean_age"),
            F.min("hours_per_week").alias("min_hours"),
        )
    )


def young_busy_occupations(
    people: DataFrame, max_mean_age: float = 40, hours_threshold: int = 5
) -> DataFrame:
    """Return people in occupations that meet the mean age and minimum hours thresholds, adding ``group_size``."""
    group_condition = (F.avg("age") <= max_mean_age) & (
        F.min("hours_per_week") > hours_threshold
    )
    return filter_groups(people, ["occupation"], group_condition, size="group_size")


def headline_figures(
    people: DataFrame, country: str = "United-States", race: str = "Asian-Pac-Islander"
) -> DataFrame:
    """Return the study's scalar metrics as a single row."""
    high_earner_age = _age_where(is_high_earner())
    low_earner_age = _age_where(F.col("salary") == LOW_SALARY)
    metrics = people.agg(
        F.count_if(_is_male()).alias("men"),
        F.count_if(F.col("sex") == "Female").alias("women"),
        F.avg(_age_where(_is_male())).alias("men_mean_age"),
        share(F.col("native_country") == country).alias("us_share"),
        F.avg(high_earner_age).alias("high_mean_age"),
        F.stddev_samp(high_earner_age).alias("high_std_age"),
        F.avg(low_earner_age).alias("low_mean_age"),
        F.stddev_samp(low_earner_age).alias("low_std_age"),
        holds_for_all(
            ~is_high_earner() | (F.col("education_num") >= HIGHER_EDUCATION_LEVEL)
        ).alias("high_educated"),
        F.max(_age_where(F.col("race") == race)).alias("oldest_in_race"),
    )
    aliases = {
        "max_hours": "max_hours",
        "people": "people_at_max",
        "percent_high": "percent_high_at_max",
    }
    max_hours_stats = longest_hours(people).select(
        F.struct(*[F.col(old).alias(new) for old, new in aliases.items()])
    )
    return metrics.withColumn("longest", max_hours_stats.scalar()).select(
        *metrics.columns, "longest.*"
    )
