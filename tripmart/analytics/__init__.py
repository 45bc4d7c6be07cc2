"""Analyses beyond the standard reports.

Functions that take ``raw`` trips apply the staging rules themselves and use source IDs and
codes. Functions that take ``staged`` trips use the decoded labels.
"""
