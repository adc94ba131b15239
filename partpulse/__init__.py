"""partpulse: find parts whose click demand moved away from their own history.

The package is a set of Spark DataFrame jobs over a click fact, a day
calendar and a refresh-request log: weekly baselines, four detectors,
set-based backfills, result-table sinks, data-quality reports, streaming
rollups and a few approximate and model-based analyses.
"""

__version__ = "0.1.0"
