"""Retail sales warehouse and analytics on Spark.

Loads landed till-sales files, validates and types each line, builds a normalised
layer and a star schema with a holiday-aware calendar, audits stored warehouse keys,
and produces profiles and sales reports, all as DataFrame plans that run at scale.
"""
