"""Whole jobs over a folder of call-centre tables.

Every function here takes ``(spark, folder)`` plus keyword parameters, reads
the tables it needs from ``folder`` and returns a lazy DataFrame.
"""
