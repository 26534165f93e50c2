"""Machine learning jobs: word embeddings, nearest neighbours, clustering and prediction."""
