"""coverset: conformal prediction sets and classifier evaluation as Spark DataFrame jobs.

The library turns tables of exported class probabilities, manifests, training logs and stored
experiment results into calibrated prediction sets and the reports built on them.  Every
operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function, so a whole experiment
grid stays one Spark plan that Catalyst can prune, push down and pipeline.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
