"""Data quality audits and repairs for feed rows that the reports drop, miss, duplicate or misattribute."""
