"""Reusable DataFrame operators.

* ``relational`` - counts, rankings, previews, unions, profiles, SQL over views.
* ``text``       - keyword line counts and word statistics over text lines.
* ``graph``      - parent-chain resolution and PageRank as iterative joins.
* ``sketches``   - approximate distinct counts, quantiles, heavy hitters, sampling.
* ``learning``   - text classifiers and regressors built on Spark ML pipelines.
"""
