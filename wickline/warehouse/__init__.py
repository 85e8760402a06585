"""The warehouse: its eleven tables, the loads that maintain them, and the hourly refresh."""
