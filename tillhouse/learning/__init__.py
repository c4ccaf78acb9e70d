"""Models for imputation and prediction.

Training is an aggregation and scoring is a join, so no model has to fit on one machine. Where results must be
deterministic, sums use integers or decimals so that they do not depend on row order.
"""
