"""DuckDB SQL equivalents of the review queries."""

_TEXT_COLUMNS = (
    "review_id",
    "user_name",
    "content",
    "app_version",
    "reviewed_at",
    "reply_content",
)
_NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')"
_STRIPPED_CONTENT = (
    r"regexp_replace(content, '[^\pL\pN\pZ\t-\r\x1C-\x1F\x{85}_.,?!]', '', 'g')"
)

WITH_CLEANED_REVIEWS = f"""
WITH blanked AS (
    SELECT * REPLACE ({", ".join(f"CASE WHEN {name} NOT IN {_NULL_MARKERS} THEN {name} END AS {name}" for name in _TEXT_COLUMNS)})
    FROM reviews
), marked AS (
    SELECT *, coalesce({", ".join(_TEXT_COLUMNS)}) IS NULL AND coalesce(score, thumbs_up_count) IS NULL AS dropped
    FROM blanked
), filled AS (
    SELECT * EXCLUDE (dropped) REPLACE ({", ".join(f"coalesce({name}, '-') AS {name}" for name in _TEXT_COLUMNS)})
    FROM marked WHERE NOT dropped
), cleaned AS (
    SELECT * REPLACE ({_STRIPPED_CONTENT} AS content) FROM filled
)"""

# A timestamp is valid if it round-trips through parsing and formatting unchanged.
WITH_DATED_REVIEWS = """
WITH dated AS (
    SELECT *, moment::DATE::TIMESTAMP AS review_day
    FROM (SELECT *, try_strptime(reviewed_at, '%Y-%m-%d %H:%M:%S') AS moment FROM reviews)
    WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = reviewed_at AND length(reviewed_at) = 19 AND year(moment) > 0
)"""

MOST_LIKED = f"""{WITH_CLEANED_REVIEWS}
SELECT (row_number() OVER (ORDER BY thumbs_up_count DESC NULLS LAST, review_id, reviewed_at, content))::INT AS place,
       review_id, reviewed_at, content, thumbs_up_count
FROM cleaned QUALIFY place <= 5"""

SHORT_CONTENT = rf"""{WITH_CLEANED_REVIEWS}
SELECT *, length(regexp_replace(content, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))::INT AS content_length
FROM cleaned WHERE content_length < 5"""

THUMBS_BY_TIMESTAMP = f"""{WITH_CLEANED_REVIEWS}
SELECT reviewed_at, count(*) AS review_count, avg(thumbs_up_count) AS mean_thumbs FROM cleaned GROUP BY ALL"""

RATING_BY_DAY = f"""{WITH_DATED_REVIEWS}
SELECT review_day, count(*) AS review_count, avg(score) AS mean_score, avg(thumbs_up_count) AS mean_thumbs
FROM dated GROUP BY ALL"""

CLEANING_AUDIT = f"""{WITH_CLEANED_REVIEWS}
SELECT file_date, count(*) AS rows_read, count(*) FILTER (dropped) AS rows_dropped,
       6 * (rows_read - rows_dropped) - {" - ".join(f"count({name})" for name in _TEXT_COLUMNS)} AS fields_filled,
       count(*) FILTER (stripped <> content) AS contents_changed, count(*) FILTER (stripped = '') AS contents_emptied,
       coalesce(sum(length(content) - length(stripped)), 0)::BIGINT AS chars_removed
FROM (SELECT *, {_STRIPPED_CONTENT} AS stripped FROM marked) GROUP BY file_date"""

LATEST_VERSIONS = f"""{WITH_CLEANED_REVIEWS}
SELECT review_id, file_date, reviewed_at, thumbs_up_count, score, content FROM cleaned WHERE review_id <> '-'
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY file_date DESC, reviewed_at DESC, thumbs_up_count DESC NULLS LAST, score DESC NULLS LAST, content DESC
) = 1"""

RATING_AND_LATENESS_BY_DAY = f"""{WITH_DATED_REVIEWS}
SELECT review_day, count(*) AS review_count, count(*) FILTER (file_date > review_day::DATE) AS late_count,
       avg(score) AS mean_score
FROM dated GROUP BY review_day"""

DISTINCT_LINES = "SELECT DISTINCT * EXCLUDE (file_date) FROM reviews"
