"""Seasonal ARIMA models without a constant (Box and Jenkins, 1970) that scale to many series and to long series."""
