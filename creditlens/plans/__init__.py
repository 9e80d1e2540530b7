"""Jobs: each reads the month's tables from a folder and returns the result plan.

Every job takes ``(spark, base_dir)`` plus keyword parameters (reporting
month, run, flags) with the defaults the monthly batch uses.
"""
