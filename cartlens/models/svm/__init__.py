"""Support vector machine with a Gaussian (RBF) kernel over a scaled price and sparse indicator features."""
