"""Training-data operators: tokens, near duplicates, quality, language, extraction and decontamination."""
