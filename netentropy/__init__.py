"""Entropy-based anomaly detection for network packet logs, built on Spark DataFrames.

The library groups packets into time buckets, measures volume and the Shannon entropy of
addresses, ports and size classes in each direction relative to a monitored host, reduces the
entropies with principal component analysis and ranks buckets by their distance from the
origin in the two-component space. Every stage is a function from DataFrame to DataFrame, so
callers can run it over any table or stream with the packet columns.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
