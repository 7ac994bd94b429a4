"""Intermediate output of each load step, for debugging why a row was or was not loaded.

Every function takes a SparkSession and a data folder, calls the same operator as the load, and leaves the
data folder unchanged. Steps that write data use the shared scratch folder and return what they wrote.
"""
