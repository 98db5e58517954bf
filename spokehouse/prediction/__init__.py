"""Models for demand, ride duration, rider type and empty stations, trained on historical data to score later rows."""
