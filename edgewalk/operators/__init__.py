"""Graph operators: functions from edge DataFrames to result DataFrames."""
