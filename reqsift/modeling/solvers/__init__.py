"""Three solvers for the same logistic regression objective, selected by feature count.

``newton`` fits a whole grid of low-dimensional models in under ten passes over the data.
``lbfgs`` handles models with too many features for a Hessian, and ``joined`` those too large
for a single machine. All share the same stopping criterion. Spark ML's own classifier cannot
regularise the intercept, fits one model at a time, and rescales rare terms in a way that
severely slows convergence on TF-IDF features.
"""
