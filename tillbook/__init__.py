"""Retail sales analytics on Spark: load POS exports, maintain a sales table and build reports."""
