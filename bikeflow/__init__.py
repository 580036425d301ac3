"""bikeflow: bike-share trip ingestion, modelling and data checks on Apache Spark.

The package turns monthly trip archives into a raw trip history, stages it
into typed trip records, builds station and calendar dimensions, runs data
checks and a set of trip analytics. Everything is expressed with the
DataFrame API so that Catalyst plans the work and Spark distributes it.
"""

__all__ = ["schemas", "session"]
