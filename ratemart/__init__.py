"""A Spark data warehouse that turns parcel-damage spreadsheet exports into rate marts, reports and models."""

__version__ = "0.1.0"
