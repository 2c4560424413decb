"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and column names:

``language``       language mixtures of documents
``decontaminate``  passages shared with benchmark items
``licenses``       licence notices
``scoring``        recurrent language model
``repeats``        long byte strings that occur more than once
``neighbours``     nearest vectors
``near_copies``    groups of near-duplicate documents
``shards``         stable shard numbers
``mixing``         copies per document that meet source targets
``quality``        text quality classifier
``divergence``     how far the word use of sources differs
``infilling``      texts rearranged for fill-in-the-middle training
``passages``       long runs of words that an earlier document has too

``queries`` applies them to a folder of tables.
"""
