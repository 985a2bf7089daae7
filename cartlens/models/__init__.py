"""Models with distributed training and inference: kernel classifier, SARIMA and LSTM."""
