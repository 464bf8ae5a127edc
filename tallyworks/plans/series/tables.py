"""The series table: one row per point, unique on ``(series_id, pos)``."""

from tallyworks.sources.tables import Table

SERIES_POINTS = Table("series_points", "series_id BIGINT, pos BIGINT, val BIGINT")
