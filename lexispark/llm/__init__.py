"""Operators for preparing training corpora of language models.

Each module holds one operator with a general interface of its own:

* ``topk_search``      exact top-k inner-product search, pruned by remaining mass
* ``packing``          documents into full token sequences by minimum bin slack
* ``token_counts``     unigram-model token counts without building the tokens
* ``quality``          importance weights against a target corpus, Gumbel sampling
* ``lsh_search``       approximate search by multi-probe p-stable hashing
* ``toxicity``         boosted trees over dense text features, calibrated
* ``near_duplicates``  weighted MinHash classes of copies and near copies
* ``licenses``         licence notices, exact and with a few typing errors
* ``language``         language identification with rejection
* ``bpe``              byte-pair encoding with reuse of shared chunks

``batches`` has the helpers they share and ``jobs`` the jobs over the tables of
a data folder. Nothing else in the library imports this package.
"""
