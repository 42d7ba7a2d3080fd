"""Spark MLlib models trained on the silver tables without sampling."""
