"""A two-layer LSTM that predicts the next value of a scaled series from the previous twelve values."""
