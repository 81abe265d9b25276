"""tickframe: price-series analytics as Spark DataFrame jobs.

Clean and aggregate landed quote lines and vendor bars into daily series,
scale, split and window them, classify daily direction with an exact
nearest-neighbour vote, and score and train LSTM forecasters, for one series
or for many keyed series at once.
"""

__version__ = "0.1.0"
