"""Batch jobs that write data: loads, repairs, exports, summaries and models.

Tables do not support concurrent writers, so stop the consumer while a job writes to its warehouse.
"""
