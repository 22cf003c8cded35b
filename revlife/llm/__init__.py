"""Operations for preparing large text corpora: deduplication, archives, language, quality, search, tokens."""
