"""Loaders, key conformance, reports and data-quality checks, as lazy DataFrame plans.

Plan functions take DataFrames and a ``JobConfig`` and return DataFrames; the functions in
``roadhealth.plans.jobs`` read the project tables from a folder and call them.
"""
