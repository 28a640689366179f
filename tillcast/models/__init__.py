"""The boosted-tree forecaster and the historical-mean benchmark it is evaluated against."""
