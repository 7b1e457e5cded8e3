"""triagekit: turn labelled security events into instruction-tuning datasets with Spark.

The package is a set of composable DataFrame operators plus a few whole jobs:

* ``sources``   - readers and writers (recursive Parquet event reader, JSONL split
  files, CSV report folders).
* ``functions`` - column expressions shared by the operators (keyed random draws,
  ASCII white-space handling, word splitting) and the event preset.
* ``operators`` - DataFrame -> DataFrame steps: conform, clean, cap, split, render,
  prompts, tokens and profiles.
* ``plans``     - table-level jobs that read a folder of Parquet tables and return a
  DataFrame, including the end-to-end preparation job.
* ``streaming`` - Structured Streaming versions of cleaning, counting and rendering.
"""

__version__ = "0.1.0"
