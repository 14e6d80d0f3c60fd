"""jobscope: Spark-native analytics for finding anomalous jobs in HPC telemetry.

Subpackages:

- ``sources``: reading and writing the telemetry, job, catalog and sequence tables.
- ``functions``: column expressions (value parsing, local time, host lists, seeded draws).
- ``operators``: DataFrame-to-DataFrame steps (attribution, grid alignment, roll-ups,
  sequence transforms, oversampling, evaluation).
- ``models``: the dilated causal convolutional classifier, trained data-parallel.
- ``streaming``: restartable Structured Streaming versions of the attribution jobs.
- ``plans``: end-to-end jobs that read a folder of tables and run a chain of operators.
"""

__version__ = "0.1.0"
