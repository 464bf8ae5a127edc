"""DuckDB SQL equivalents of the census queries."""

ANSWER_COUNTS = """
SELECT *, people / sum(people) OVER (PARTITION BY column_name) AS share FROM (
    SELECT column_name, answer, count(*) AS people
    FROM census UNPIVOT (answer FOR column_name IN (
        workclass, education, marital_status, occupation, relationship, race, sex, native_country, salary
    ))
    WHERE answer NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') GROUP BY ALL
)"""

AGE_BY_SALARY = """
SELECT salary, count(age) AS people, avg(age) AS mean_age, stddev_samp(age) AS std_age
FROM census WHERE salary IN ('>50K', '<=50K') GROUP BY ALL"""

HIGH_EARNERS_EDUCATED = """
SELECT count(*) AS high_earners, count(*) FILTER (education_num < 11) AS below_level,
       count(*) - count(education_num) AS unknown_level, coalesce(min(education_num) >= 11, true) AS all_educated
FROM census WHERE salary = '>50K'"""

AGE_PROFILE = """
SELECT grouped_by, race, sex, count(age) AS n, avg(age) AS mean_age, stddev_samp(age) AS std_age,
       min(age) AS min_age, quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50,
       quantile_cont(age, 0.75) AS p75, max(age) AS max_age
FROM (
    SELECT 'race_sex' AS grouped_by, race, sex, age FROM census WHERE race IS NOT NULL AND sex IS NOT NULL
    UNION ALL SELECT 'race', race, NULL, age FROM census WHERE race IS NOT NULL
    UNION ALL SELECT 'sex', NULL, sex, age FROM census WHERE sex IS NOT NULL
) GROUP BY ALL"""

HIGH_EARNERS_BY_MARRIAGE = """
SELECT population, marital_status LIKE 'Married%' AS married, count(*) AS people,
       count(*) FILTER (salary = '>50K') AS high_earners, high_earners / people AS high_share
FROM (SELECT 'all' AS population, * FROM census UNION ALL SELECT 'men', * FROM census WHERE sex = 'Male')
WHERE marital_status IS NOT NULL GROUP BY 1, 2"""

LONGEST_HOURS = """
SELECT max(hours_per_week) AS max_hours, count(*) AS people, count(*) FILTER (salary = '>50K') AS high_earners,
       100 * high_earners / nullif(people, 0) AS percent_high
FROM census WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)"""

HOURS_BY_COUNTRY = """
SELECT native_country, coalesce(salary = '>50K', false) AS high_earner, count(*) AS people,
       avg(hours_per_week) AS mean_hours
FROM census WHERE native_country IS NOT NULL GROUP BY ALL"""

HIGH_EARNERS_BY_AGE_GROUP = """
SELECT *, high_earners = max(high_earners) OVER () AS is_top FROM (
    SELECT age_group,
           (SELECT count(*) FROM census WHERE salary = '>50K' AND age BETWEEN youngest AND oldest) AS high_earners
    FROM (VALUES ('young', 2, 35), ('adult', 36, 70), ('retiree', 71, 100)) bins(age_group, youngest, oldest)
)"""

OCCUPATION_SIZES = """
SELECT occupation, count(*) AS people, avg(age) AS mean_age, min(hours_per_week) AS min_hours
FROM census WHERE occupation IS NOT NULL GROUP BY ALL"""

YOUNG_BUSY_OCCUPATIONS = """
SELECT *, count(*) OVER peers AS group_size FROM census WHERE occupation IS NOT NULL
WINDOW peers AS (PARTITION BY occupation)
QUALIFY avg(age) OVER peers <= 40 AND min(hours_per_week) OVER peers > 5"""
