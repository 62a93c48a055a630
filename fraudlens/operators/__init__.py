"""DataFrame operators: splits and caps, profiles, features, evaluation, scoring and training.

- ``sampling``: hash splits, top-n caps, per-part caps.
- ``profiling``: column health, label balance, duplicate content, fitted divisors.
- ``features``: labelled two- and thirty-feature examples, clustering points.
- ``evaluation``: latest stored predictions paired with labels; error rates,
  confusion counts, exact and binned curve areas.
- ``scoring``: saved linear, tree and k-means models compiled into expressions.
- ``training``: Spark ML pipelines with their scaling, forest majority vote, k-means.
- ``linear_svm``: the hinge-loss SVM solved by Newton steps on Spark aggregates.
"""
