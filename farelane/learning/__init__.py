"""Feature engineering and linear models for predicting a trip's total amount."""
