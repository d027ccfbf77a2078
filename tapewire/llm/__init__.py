"""Text corpus preprocessing for language model training.

Includes filters (toxicity, language, license), three deduplication methods, tokenization, sequence
packing, vector and keyword search, chat formatting and a chat prefix trie. Each operator is a
DataFrame transformation; ``jobs`` applies them to stored tables. Nothing else in the library
depends on this package.
"""
