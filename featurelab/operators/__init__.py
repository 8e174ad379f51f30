"""Reusable DataFrame operators.

Operators take column names and know nothing about students; the jobs in
``featurelab.plans`` supply the domain constants.
"""
