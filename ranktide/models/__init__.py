"""Models trained on the ranking history and the search facts.

Training data stays distributed. Only model parameters, or the aggregates needed to solve for them,
are collected to the driver, and predictions are ordinary column expressions.
"""
