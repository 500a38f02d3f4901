"""Structured Streaming jobs over till messages and back-office corrections.

Each job takes a streaming DataFrame and a warehouse and returns the queries it started. Its
checkpoint is stored in the warehouse alongside its tables, so it resumes on restart. The final
table contents are independent of arrival order, batch sizes and restarts.
"""
