"""procurelake: a public-procurement warehouse built on Apache Spark.

Raw procurement feeds (tenders, bids, awards and their lookups) are landed
from CSV folders, conformed into typed and nested tables, and summarised into
reporting tables, lookups and analytic reports. Every job is a Spark
DataFrame / SQL plan; nothing runs on the driver beyond planning.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
