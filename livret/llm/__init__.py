"""Text preparation for language-model training, as Spark jobs: deduplication,
filtering, tokenization, packing, fingerprints and chat formatting.  Nothing
else in the library imports this package."""
