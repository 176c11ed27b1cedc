"""Predictive models based on graph proximity."""
