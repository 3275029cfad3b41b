"""Spark-native cleaning and analysis of road-traffic collision records.

The package reads raw crash feeds, cleans them into typed tables and answers
calendar, place, cause and hypothesis questions about them, all as Spark
DataFrame plans built from built-in expressions.
"""

__version__ = "0.1.0"
