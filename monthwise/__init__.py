"""monthwise: monthly customer panels on Spark.

Builds a per-line, per-month feature table from raw monthly extracts (subscribers, labels, contract
addenda, digital profile, roaming, handsets, traffic and bundles), fits categorical encoders and a
boosted-tree propensity model with stratified cross-validation, and scores any month, all as Spark
DataFrame and MLlib jobs.
"""

__version__ = "0.1.0"
