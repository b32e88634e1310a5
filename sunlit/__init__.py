"""sunlit: Spark jobs that turn photovoltaic sensor readings into efficiency predictions.

The package cleans raw readings with physical-range rules, derives physical
features, clips, encodes and scales them, trains and compares gradient-boosted
tree regressors with cross-validation and random search, and scores tables,
uploaded CSV files and streams of posted records with the published model.
"""

__version__ = "0.1.0"
