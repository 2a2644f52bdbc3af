"""Models trained on Spark and model explainability tools."""
