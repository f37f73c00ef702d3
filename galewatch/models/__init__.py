"""The isolation forest and the LSTM autoencoder, trained and applied as Spark jobs."""
