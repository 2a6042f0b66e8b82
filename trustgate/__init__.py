"""trustgate: a Spark-native data trust gate.

It lands raw order and payment files, stages them into typed tables, runs
data checks, reconciles the two systems row by row and by daily totals, applies
waivers for known mismatches, and records an audit trail with a SUCCESS, FAIL
or ERROR verdict per landing drop. Every operator is a lazy DataFrame
transformation keyed by ``data_dir``, so any number of drops runs in one job.
"""

__all__ = ["session"]
