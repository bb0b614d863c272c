"""Customer-acquisition economics on Spark: attribution, cohorts, costs, forecasts and targets."""
