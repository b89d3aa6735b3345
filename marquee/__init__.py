"""marquee: recommendation, clustering and binary classification on Spark DataFrames.

The library reads ratings, a film catalog, a genre list, labelled page lines and
hourly rental counts, cleans them, and runs the model jobs around them: matrix
factorization with ALS, top-k recommendation and item similarity, k-means over
factor vectors, gradient-descent linear classifiers, naive Bayes and decision
trees, curve metrics, and reproducible k-fold and per-user holdout splits.

Layout:

* ``marquee.sources``   readers with declared schemas, validation and quarantine
* ``marquee.functions`` column expressions over ``array<double>`` vectors
* ``marquee.operators`` DataFrame-in, DataFrame-out building blocks
* ``marquee.plans``     end-to-end jobs taking ``(spark, data_dir)``
* ``marquee.streaming`` restartable Structured Streaming jobs
"""

__version__ = "0.1.0"
