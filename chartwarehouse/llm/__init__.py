"""Preparing text corpora for language model training, on Spark.

* ``quality``        score documents by their nearest labelled neighbours
* ``jaccard``        near-duplicate documents by their word shingles
* ``passages``       near-duplicate passages inside documents
* ``decontaminate``  benchmark passages in documents
* ``bpe``            byte-level BPE encoding and decoding
* ``urls``           URL rules and a URL classifier
* ``warc``           WARC archives written and read in bounded memory
* ``language_model`` cross-entropy difference of two n-gram models
* ``neighbours``     approximate nearest neighbours of vectors
* ``chat``           chat formatting with a loss mask
* ``periodic``       loops in texts, and their removal
* ``simhash``        near-duplicate documents by their fingerprints
* ``prefix_trie``    beginnings that conversations share

``words``, ``components`` and ``tables`` are helpers of these.
"""
