"""Batch jobs over the tables under a root folder.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables
it needs with declared schemas and composes operators; nothing is collected
to the driver.  Jobs pin the session time zone to UTC.
"""
