"""A PySpark warehouse for yearly country statistics: loads, KPIs, profiles and segments."""

__version__ = "0.1.0"
