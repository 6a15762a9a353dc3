"""Warehouse analytics: trends, breakdowns, parcel damage histories and route network analysis."""
