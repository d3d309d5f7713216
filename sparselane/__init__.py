"""sparselane: sparse matrix products and logistic regression on Spark.

Reads raw LIBSVM and tab-separated lines into DataFrames, multiplies sparse
matrices with vectors, trains binary logistic regression (momentum descent
with weights on the driver or as a distributed table, gradient descent, and
Spark ML's quasi-Newton solver), and scores and evaluates models with log
loss, normalized entropy and ROC curves. Every pass over data is a Spark
DataFrame job.
"""

__version__ = "0.1.0"
