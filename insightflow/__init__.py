"""Spark-native analytics for student retention, review catalogues, bestseller lists and
incremental transcript loads.

Every public function takes and returns DataFrames (or Columns); nothing is collected onto the
driver except scalar statistics and fitted model parameters.
"""

__version__ = "0.1.0"
