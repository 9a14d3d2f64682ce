"""hearthwatch: a Spark warehouse for home-sensor telemetry.

Raw sources are landed as all-text staging tables, cleaned into typed core
tables, modelled as a star schema with an hourly device fact, and reported on.
Every job is a DataFrame plan, so it runs the same on a laptop and a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
