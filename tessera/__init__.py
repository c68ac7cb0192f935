"""tessera: Spark-native analytics for card spend, auto loans, recipes and marketplace actions.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst can push filters into the scan,
prune columns and plan partial aggregation. The four workloads live in
``tessera.plans``; readers and writers in ``tessera.sources``; column
expressions in ``tessera.functions``; generic operators in
``tessera.operators``; Structured Streaming jobs in ``tessera.streaming``.
"""

__version__ = "0.1.0"
