"""Predictive models trained on historical run and audience data."""
