"""Census income data: typed ingestion, study reports and an income model."""
