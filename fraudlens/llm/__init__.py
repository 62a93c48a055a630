"""Operators that prepare text and embedding tables for language-model training.

Each module holds one operator with a general interface, and a job that
applies it to the stored tables:

- ``secrets``            credentials and random strings in texts
- ``quality``            kernel classifier of document quality
- ``near_duplicates``    ProbMinHash near-copies of documents
- ``embedding_links``    near-copies among embeddings, by quantised tiles
- ``fingerprints``       context-triggered piecewise hashes
- ``mixing``             sources mixed to target weights
- ``licenses``           licence notices by paragraph
- ``packing``            token sequences packed with little padding
- ``url_filter``         allow and block rules for URLs
- ``toxicity``           character n-gram classifier
- ``spelling``           spelling variants of words, by pivotal bigrams
- ``divergence``         how far the sources of a language differ in their words
- ``warc``               web archives, written and read in parallel

``storage``, ``words``, ``linear``, ``samples`` and ``components`` hold what
they share.
"""
