"""keytrace: Spark jobs that turn keystroke logs of timed writing sessions into
per-session features, profiles, statistics and essay-score models.

Sub-packages:

* ``sources``   -- reading, validating and cleaning logs and labels; writers.
* ``functions`` -- reusable Column expressions (tokenising, grid snapping, ...).
* ``operators`` -- DataFrame-level building blocks: ordered scans over sessions,
  feature blocks, label-aware encoders, vectorisers, transforms, statistics and models.
* ``plans``     -- end-to-end jobs that read the log tables from a folder and
  return a result DataFrame, plus preset feature pipelines.
"""

__all__ = ["sources", "functions", "operators", "plans"]
