"""DataFrame operators: decoding, typing, extraction, rules, deduplication."""
