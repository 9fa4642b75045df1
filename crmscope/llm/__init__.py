"""Training-data preparation on Spark: deduplication, mixing, tokens, quality, language,
search, language models, web pages and web archives."""
