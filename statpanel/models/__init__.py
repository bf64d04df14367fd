"""Statistical models of the panel: effects, imputation, similarity, clustering and classification."""
