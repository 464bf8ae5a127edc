"""App reviews from daily CSV files: cleaning, document loads, reports and a rating model."""
