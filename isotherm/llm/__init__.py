"""Text-corpus operators for preparing training data at scale.

Each module holds one operator as plain functions on DataFrames; ``queries``
applies them to the stored tables with production parameters.
"""
