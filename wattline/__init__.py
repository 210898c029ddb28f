"""wattline: electricity-grid readings on Spark.

Batch and streaming jobs share plain ``DataFrame -> DataFrame`` operators:
decode and validate keyed JSON messages, keep the latest revision of every
reading, publish history and hourly increments, keep a state table and a
document index current, and report demand, production mix and emissions.
"""

__version__ = "0.1.0"
