"""Runnable jobs: each reads a folder of extracts and returns its result.

Every function here takes ``(spark, base_dir)`` plus keyword parameters with
documented defaults, reads only the tables it needs and hands them to the
DataFrame operators in ``fieldops.operators``.
"""
