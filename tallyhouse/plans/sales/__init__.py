"""Cleaning, star-schema warehousing and analysis of the online shop's sales file."""
