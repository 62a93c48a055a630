"""fraudlens: card-fraud model training, scoring and evaluation on Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks and
jobs over card-transaction tables and text-line streams:

- ``sources``    read typed transactions, raw CSV export files and landed
                 stream deliveries.
- ``functions``  column expressions: repeatable hash splits, feature
                 layouts, number validation, vector maths, curve-area
                 formulas.
- ``operators``  splits, caps, profiles, feature building, stored-model
                 scoring, stored-prediction evaluation and model training.
- ``plans``      end-to-end batch jobs (train, hold out, evaluate, save and
                 reload) and incremental loads.
- ``streaming``  Structured Streaming jobs: file sources, previews,
                 quarantine, frozen-model scoring and online k-means and
                 least-squares models with versioned state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
