"""The sequence classifier: a NumPy temporal convolutional network, trained
data-parallel on Spark."""
