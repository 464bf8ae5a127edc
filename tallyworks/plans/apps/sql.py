"""DuckDB SQL equivalents of the app catalogue queries."""

from tallyworks.plans.apps.tables import FIELD_TYPES

_NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')"
_INTEGER_PATTERN = "'-?[0-9]{1,38}([.]0+)?'"
_NUMBER_PATTERN = "'-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]{1,2})?'"


def _cast_field_sql(name: str, dtype: str) -> str:
    if dtype == "STRING":
        return f"CASE WHEN {name} NOT IN {_NULL_MARKERS} THEN {name} END AS {name}"
    pattern, expr = (
        (_NUMBER_PATTERN, name)
        if dtype == "DOUBLE"
        else (_INTEGER_PATTERN, f"split_part({name}, '.', 1)")
    )
    return f"CASE WHEN regexp_full_match({name}, {pattern}) THEN try_cast({expr} AS {dtype}) END AS {name}"


WITH_TYPED_LISTINGS = f"""
WITH typed AS (SELECT {", ".join(_cast_field_sql(name, dtype) for name, dtype in FIELD_TYPES.items())}, file_date FROM apps)"""

_UNPIVOTED_FIELDS = " UNION ALL ".join(
    f"SELECT '{name.upper()}' AS column_name, '{dtype}' AS declared, {name} AS field, file_date FROM apps"
    for name, dtype in FIELD_TYPES.items()
)

COLUMN_PROFILE = f"""
WITH kinds AS (
    SELECT *, CASE WHEN field IS NULL OR field IN {_NULL_MARKERS} THEN 'missing'
                   WHEN regexp_full_match(field, '-?[0-9]{{1,18}}') THEN 'whole'
                   WHEN regexp_full_match(field, {_NUMBER_PATTERN}) THEN 'number' ELSE 'text' END AS kind
    FROM ({_UNPIVOTED_FIELDS})
)
SELECT column_name,
       count(*) FILTER (kind = 'missing') AS missing_count, count(*) FILTER (kind = 'whole') AS whole_count,
       count(*) FILTER (kind = 'number') AS number_count, count(*) FILTER (kind = 'text') AS text_count,
       CASE WHEN text_count > 0 OR whole_count + number_count = 0 THEN 'string'
            WHEN number_count > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       (max(length(field)) FILTER (kind <> 'missing'))::INT AS max_length
FROM (SELECT unnest({[name.upper() for name in FIELD_TYPES]}) AS column_name) LEFT JOIN kinds USING (column_name)
GROUP BY column_name"""

UNREADABLE_NUMBERS = f"""
SELECT column_name, field AS raw_text, count(*) AS row_count, min(file_date) AS first_file_date FROM ({_UNPIVOTED_FIELDS})
WHERE declared <> 'STRING' AND field NOT IN {_NULL_MARKERS}
  AND NOT CASE declared WHEN 'DOUBLE' THEN regexp_full_match(field, {_NUMBER_PATTERN})
          ELSE regexp_full_match(field, {_INTEGER_PATTERN}) END
GROUP BY ALL"""

NEW_ROWS_PER_FILE = f"""
SELECT file_date, count(*) AS row_count, count(*) FILTER (of_day = 1) AS distinct_count,
       count(*) FILTER (of_all = 1) AS new_count
FROM (
    SELECT file_date, row_number() OVER (PARTITION BY {", ".join(FIELD_TYPES)}, file_date) AS of_day,
           row_number() OVER (PARTITION BY {", ".join(FIELD_TYPES)} ORDER BY file_date) AS of_all
    FROM apps
) GROUP BY ALL"""

GENRE_PROFILE = f"""{WITH_TYPED_LISTINGS}
SELECT primary_genre, count(*) AS listings, count(DISTINCT _id) AS app_count, avg((price_usd = 0)::INT) AS free_share,
       median(price_usd) FILTER (price_usd > 0) AS median_paid_price, avg(total_average_rating) AS mean_rating
FROM typed WHERE primary_genre IS NOT NULL GROUP BY ALL"""

PRICE_HISTORY = f"""{WITH_TYPED_LISTINGS}, daily AS (
    SELECT ios_app_id, file_date, max(price_usd) AS price_usd FROM typed
    WHERE ios_app_id IS NOT NULL AND price_usd IS NOT NULL GROUP BY ALL
), periods AS (
    SELECT d.*, (
        SELECT min(file_date) FROM daily later
        WHERE later.ios_app_id = d.ios_app_id AND later.file_date > d.file_date AND later.price_usd <> d.price_usd
    ) AS valid_to
    FROM daily d
)
SELECT ios_app_id, min(file_date) AS valid_from, valid_to, price_usd FROM periods GROUP BY ALL"""

WAREHOUSE_ROWS = f"""{WITH_TYPED_LISTINGS}
SELECT {", ".join(f'{name} AS "{name.upper()}"' for name in FIELD_TYPES)} FROM typed"""

CURRENT_APPS = f"""{WITH_TYPED_LISTINGS}
SELECT ios_app_id, title, total_number_of_ratings, price_usd,
       min(file_date) OVER (PARTITION BY ios_app_id) AS first_seen, file_date AS last_seen
FROM typed WHERE ios_app_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ios_app_id
    ORDER BY file_date DESC, total_number_of_ratings DESC NULLS LAST, price_usd DESC NULLS LAST, title DESC NULLS LAST
) = 1"""
