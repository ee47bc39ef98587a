"""Operators that prepare document collections for training language models.

Every operator takes a DataFrame of documents or vectors, names the columns it reads
(``id_col``, ``text_col``) and ignores or passes through the others.  Nothing
else in the library imports this package.

* ``fragments``          -- exact BPE encoding of cached text fragments, and decoding
* ``token_files``        -- token ids in seekable, checksummed zstandard files
* ``token_counts``       -- token counts behind a cache of content digests
* ``packing``            -- documents packed into fixed-length training sequences
* ``simhash``            -- near-duplicate groups by SimHash distance
* ``multiset_hash``      -- order-independent, incremental document fingerprints
* ``secrets``            -- credentials, told from widely copied examples
* ``quality_rules``      -- word statistics and robust multivariate outliers
* ``quality_classifier`` -- random-indexing vectors and a small neural network
* ``toxicity``           -- votes of the nearest labelled examples
* ``inner_products``     -- exact search for the largest inner products
* ``whitening``          -- principal components scaled to variance one
* ``collocations``       -- phrases whose words belong together
* ``jobs``               -- the operators applied to a folder of tables
"""
