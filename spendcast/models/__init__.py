"""Spend, churn and clustering models trained on customer features with Spark MLlib."""
