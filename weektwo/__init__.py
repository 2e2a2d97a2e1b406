"""Second-week retention analytics and churn prediction for mobile games, on Spark."""

__version__ = "0.1.0"
