"""Operators that turn a raw text corpus into training data for a language model.

``html_extraction``       main content extraction from web pages, using boosted trees over DOM nodes
``language_id``           span-level language identification, using Viterbi over per-word scores
``quality``               document statistics, hard rules and monotonic boosted trees
``toxicity``              toxicity classification, using a chain of linear classifiers
``licenses``              license notice detection, using MinHash bands over text windows
``line_dedup``            removal of duplicate and near-duplicate lines, using an exact similarity join
``jaccard_join``          near-duplicate document clustering, using a token-group matrix
``minhash_dedup``         near-duplicate document removal, using banded one-permutation hashing
``decontamination``       benchmark contamination detection, using rare n-gram seeds and local alignment
``packing``               packing into fixed-length training sequences, using best-two-fit
``token_files``           on-disk token id storage, compressed with a shared dictionary
``conversation_repair``   role alternation repair, using bidirectional Dijkstra over an edit lattice
``prefix_trie``           shared conversation prefixes, aggregated using centroid decomposition

Documents are rows with ``doc_id`` and ``text``; conversations are rows with ``conv_id``, ``turn``,
``role`` and ``text``. ``queries`` runs the document and page operators against a data directory.
Nothing else in the library depends on this package.
"""
