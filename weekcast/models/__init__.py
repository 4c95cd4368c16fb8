"""Item clustering, model training, scoring and forecasting on Spark ML."""
