"""An app catalogue built from daily CSV files: the layered warehouse, the master table and reports."""
