"""Versioned storage for the rooms and students tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.operators.constraints import (
    VIOLATIONS,
    cascade_delete,
    check_constraints,
    is_valid,
)
from tallyworks.plans.dormitory.tables import (
    LIVES_IN,
    ROOM_RULES,
    ROOMS,
    STUDENT_RULES,
    STUDENTS,
)
from tallyworks.sources.folders import materialize, release
from tallyworks.sources.tables import cluster_by_range, empty_table
from tallyworks.sources.versions import Versions

ROOM_ORDER = ("id",)
STUDENT_ORDER = ("room", "birthday", "sex", "id")

# Name suffix for versions clustered by the sort keys above.
_INDEXED_MARKER = "indexed"


class DormitoryStore:
    """Folder-backed store that enforces constraints on the rooms and students tables.

    Every change publishes both tables atomically as a new version, so an interrupted job never
    breaks referential integrity. The first load creates the tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = Versions(spark, f"{folder}/tables")
        self.quarantines = Versions(spark, f"{folder}/quarantine")

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return rooms and students from the current version. Both are empty before the first load."""
        current_path = self.versions.current()
        if current_path is None:
            return empty_table(self.spark, ROOMS.schema), empty_table(
                self.spark, STUDENTS.schema
            )
        return ROOMS.read(self.spark, current_path), STUDENTS.read(
            self.spark, current_path
        )

    def quarantine(self) -> tuple[DataFrame, DataFrame]:
        """Return the rooms and students quarantined by the last load, with their ``violations``."""
        return self.quarantines.read(ROOMS.name), self.quarantines.read(STUDENTS.name)

    def reload(
        self, rooms: DataFrame, students: DataFrame, index: bool = False
    ) -> None:
        """Quarantine invalid input rows, then replace both tables with the valid rows."""
        rooms = materialize(check_constraints(rooms, ROOM_RULES))
        students = materialize(
            check_constraints(students, STUDENT_RULES, parents=rooms)
        )
        invalid_rows = {
            ROOMS.name: rooms.filter(~is_valid()),
            STUDENTS.name: students.filter(~is_valid()),
        }
        self.quarantines.publish_tables(invalid_rows)
        self._replace(
            rooms.filter(is_valid()).drop(VIOLATIONS),
            students.filter(is_valid()).drop(VIOLATIONS),
            index,
        )
        release(rooms, students)

    def add_index(self) -> None:
        """Rewrite the tables with range clustering so lookups by room, birthday and sex scan less data."""
        self._replace(*self.tables(), index=True)

    def delete_rooms(self, condition: Column) -> None:
        """Delete rooms matching the condition and cascade to their students, preserving any clustering."""
        is_indexed = (self.versions.current() or "").endswith(_INDEXED_MARKER)
        self._replace(*cascade_delete(*self.tables(), LIVES_IN, condition), is_indexed)

    def _replace(self, rooms: DataFrame, students: DataFrame, index: bool) -> None:
        if index:
            rooms = cluster_by_range(rooms, ROOM_ORDER)
            students = cluster_by_range(students, STUDENT_ORDER)
        self.versions.publish_tables(
            {ROOMS.name: rooms, STUDENTS.name: students},
            _INDEXED_MARKER if index else "",
        )
