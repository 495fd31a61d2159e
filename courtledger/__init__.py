"""A Spark warehouse of tennis results: loads, audits, analytics and forecasts."""
