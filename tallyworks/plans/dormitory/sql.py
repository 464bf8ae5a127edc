"""DuckDB SQL equivalents of the dormitory queries."""

WITH_VALID_ROWS = """
WITH valid_rooms AS (
    SELECT * FROM rooms
    QUALIFY count(*) OVER (PARTITION BY id) = 1 AND id IS NOT NULL AND length(name) <= 30
), valid_students AS (
    SELECT * FROM (SELECT * FROM students QUALIFY count(*) OVER (PARTITION BY id) = 1)
    WHERE id IS NOT NULL AND birthday IS NOT NULL AND length(name) <= 100 AND length(sex) <= 1
      AND room IN (SELECT id FROM valid_rooms)
), residents AS (
    SELECT s.*, r.id AS room_id, r.name AS room_name FROM valid_students s JOIN valid_rooms r ON s.room = r.id
)"""

_MONTHS = (
    "12 * (2025 - year(birthday)) + 3 - month(birthday) - (day(birthday) > 15)::INT"
)
_DAYS = "15 - day(birthday) + CASE WHEN day(birthday) > 15 THEN day(last_day(birthday)) ELSE 0 END"

VALID_STUDENTS = f"{WITH_VALID_ROWS} SELECT * FROM valid_students"

ROSTER = (
    f"{WITH_VALID_ROWS} SELECT id, name, room, sex, birthday, room_name FROM residents"
)

OCCUPANCY = f"{WITH_VALID_ROWS} SELECT room_id, room_name, count(*) AS student_count FROM residents GROUP BY ALL"

OCCUPANCY_WITH_EMPTY = f"""{WITH_VALID_ROWS}
SELECT r.id AS room_id, r.name AS room_name, count(s.id) AS student_count,
       count(*) FILTER (sex = 'M') AS men, count(*) FILTER (sex = 'F') AS women
FROM valid_rooms r LEFT JOIN valid_students s ON s.room = r.id GROUP BY ALL"""

OCCUPANCY_BY_UNIQUE_NAME = f"""
SELECT room_name, student_count FROM ({OCCUPANCY}) QUALIFY count(*) OVER (PARTITION BY room_name) = 1"""

YOUNGEST = f"""{WITH_VALID_ROWS}
SELECT (row_number() OVER (ORDER BY mean_age_days, room_id))::INT AS place, *
FROM (SELECT room_id, room_name, avg(30 * ({_MONTHS}) + {_DAYS}) AS mean_age_days FROM residents GROUP BY ALL)
QUALIFY place <= 5"""

WIDEST_AGE_GAP = f"""{WITH_VALID_ROWS}
SELECT (row_number() OVER (ORDER BY gap_seconds DESC, room_id))::INT AS place, *
FROM (
    SELECT room_id, room_name, (epoch_us(max(birthday)) - epoch_us(min(birthday))) // 1000000 AS gap_seconds
    FROM residents GROUP BY ALL
)
QUALIFY place <= 5"""

MIXED_SEX_ROOMS_IN_XML = rf"""{WITH_VALID_ROWS}
SELECT room_id, regexp_replace(room_name, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', '', 'g') AS room_name
FROM residents GROUP BY ALL HAVING count(DISTINCT sex) = 2"""

CALENDAR_AGES = f"SELECT id, birthday, ({_MONTHS})::INT AS age_months, ({_DAYS})::INT AS age_days FROM students"

WITHOUT_GUEST_SUITES = f"""{WITH_VALID_ROWS}
SELECT 'rooms' AS table_name, id, name, NULL::BIGINT AS room FROM valid_rooms WHERE name <> 'Guest suite'
UNION ALL
SELECT 'students', id, name, room FROM residents WHERE room_name <> 'Guest suite'"""

CONSTRAINT_VIOLATIONS = f"""{WITH_VALID_ROWS}
SELECT table_name, id, violation, count(*) AS row_count FROM (
    SELECT 'rooms', id, 'null_field' FROM rooms WHERE id IS NULL OR name IS NULL
    UNION ALL SELECT 'rooms', id, 'too_long' FROM rooms WHERE length(name) > 30
    UNION ALL SELECT 'rooms', id, 'duplicate_id' FROM rooms QUALIFY count(id) OVER (PARTITION BY id) > 1
    UNION ALL SELECT 'students', id, 'null_field' FROM students
        WHERE id IS NULL OR name IS NULL OR room IS NULL OR sex IS NULL OR birthday IS NULL
    UNION ALL SELECT 'students', id, 'too_long' FROM students WHERE length(name) > 100 OR length(sex) > 1
    UNION ALL SELECT 'students', id, 'duplicate_id' FROM students QUALIFY count(id) OVER (PARTITION BY id) > 1
    UNION ALL SELECT 'students', id, 'unknown_room' FROM students
        WHERE room IS NOT NULL AND room NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)
    UNION ALL SELECT 'students', id, 'invalid_room' FROM students
        WHERE room IN (SELECT id FROM rooms EXCEPT SELECT id FROM valid_rooms)
) found(table_name, id, violation) GROUP BY ALL"""
