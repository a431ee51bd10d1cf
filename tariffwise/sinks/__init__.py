"""Writers: replaced tables, date-partitioned snapshots, views, JSON records and CSV files."""
