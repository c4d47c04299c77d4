"""verilake: load, reconcile and analyse shop data with Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   - reading tables (files, SQL, JDBC), previews, counts, census, checksums
                  and path-based table writes (append, snapshot, restore).
* ``functions`` - column helpers shared by the operators (rounding, NaN handling, digests).
* ``operators`` - validation findings, reconciliation checks, marts, derived tables,
                  run-history analytics and load steps.
* ``plans``     - multi-step jobs: guarded loads with rollback, rule runs, scenario runs,
                  mart check suites and the load-then-validate workflow.
* ``streaming`` - Structured Streaming loads and continuously maintained job runs.
* ``jobs``      - ready-made jobs of ``(spark, folder)`` over a folder of shop tables.
"""

from verilake.session import build_session, work_root

__all__ = ["build_session", "work_root"]
