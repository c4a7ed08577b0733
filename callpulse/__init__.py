"""callpulse: contact-centre call analytics on Apache Spark.

The package turns raw call events into a stored call history, computes the
service-quality KPIs of a contact centre (service level, abandonment,
transfers, first-call resolution, handle time, ratings and sentiment) for the
whole centre and per queue, status and agent, keeps a realtime view of agent
occupancy, and shapes the stored figures for a dashboard.

Layout:
  sources/    reading tables and event streams, writing folder tables
  functions/  Column expressions (decoding, KPI formulas, display rules)
  operators/  DataFrame -> DataFrame operators shared by batch and streaming
  plans/      whole jobs over a folder of tables: read, run operators, return
  streaming/  Structured Streaming jobs (ingest, landing, KPI series, realtime)
"""

__version__ = "0.1.0"
