"""deskpulse: Spark-native analytics for IT service-desk incident tickets.

The package turns raw ticket extracts into typed tables, classifies tickets
with ordered keyword rules, ranks workload, finds location hotspots, and turns
ticket counts into gap-free time series for outlier clipping, seasonal
decomposition and forecasting.  Every operator is a lazy function over Spark
DataFrames or Columns; nothing is collected to the driver.
"""

__version__ = "0.1.0"
