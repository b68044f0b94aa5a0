"""Preparation of language-model training text, as Spark jobs.

Each module holds one operator with its own general interface and a thin
``(spark, data_dir)`` query that applies it to a whole table:

* ``decontaminate`` -- documents that repeat benchmark items.
* ``jaccard``       -- near-duplicate documents by word-shingle similarity.
* ``pii``           -- personal data spans.
* ``mixing``        -- mixing sources to target weights.
* ``licenses``      -- licence notices inside documents.
* ``quality_model`` -- graded quality classifier.
* ``rules``         -- cascade of quality rules.
* ``warc``          -- web archives packaged as ZIP.
* ``repeats``       -- repeated passages by suffix sorting.
* ``token_store``   -- token ids in binary shards with a keyed index.
* ``sharding``      -- reproducible shuffle into equal shards.
* ``clusters``      -- centroid clustering with exact distances.
* ``negatives``     -- hard-negative mining over embeddings.

``text`` and ``store`` hold what several of them share.  Nothing else in the
library imports this sub-package.
"""
