"""Predictive models trained with Spark ML. Each holds out a quarter of the rows for evaluation."""
