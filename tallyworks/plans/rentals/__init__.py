"""Film rental data: catalogue and rental reports, database extraction and recommendations."""
