"""Models fitted on trip data: estimates, forecasts, candidate rules and explanations."""
