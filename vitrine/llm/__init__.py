"""Operations for preparing text corpora, web pages and embeddings for model training."""
