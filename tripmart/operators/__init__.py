"""Generic relational operators that Spark does not provide.

All are skew-tolerant: no task has to hold an entire group, even if one key has a third of all rows.
"""
