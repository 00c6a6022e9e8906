"""DataFrame-to-DataFrame operators: corpus, text, model, similarity and run analytics."""
