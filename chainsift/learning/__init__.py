"""Training and inference for wallet embeddings and graph autoencoders on Spark."""
