"""Load, validate, aggregate and analyse taxi trips with PySpark."""
