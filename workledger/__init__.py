"""Timesheet and bookkeeping analytics on Spark.

Turns logs or streams of start and stop commands into work intervals,
totals that time by day, month, year, task, project and client, reports
invoices and payments with conversion to CZK, and checks the tables for
integrity, all as DataFrame, Spark SQL and Structured Streaming jobs.
"""
