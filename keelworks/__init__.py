"""Document shredding, validated loads, schema export and fleet monitoring on Apache Spark."""

__version__ = "0.1.0"
