"""Delay classifiers and airport clustering on Spark MLlib."""
