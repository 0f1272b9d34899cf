"""railpulse: regional rail punctuality, commuter complaints and rainfall on Spark.

The library turns landed station-board responses, a stream of social posts and
rain-sensor readings into clean tables, joins them into an hourly dataset and
reports daily punctuality. Every transform is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so batch jobs and Structured
Streaming queries share the same code.
"""

__version__ = "0.1.0"
