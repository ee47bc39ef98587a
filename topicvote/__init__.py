"""topicvote: an online one-vs-one topic classifier for short news posts, on Spark.

Raw posts are filtered, labelled by account and cut into 12-hour batches; their
text is cleaned into tokens and turned into mean word vectors; fifteen pairwise
logistic models learn batch after batch and vote on each post's topic.  Every
step is a DataFrame transformation or a Structured Streaming query.

Sub-packages:

* ``functions``  -- column expressions (text cleaning, time parsing, labels)
* ``sources``    -- readers and writers (tables, delimited files, JSON lines,
  word vectors, the versioned model store)
* ``operators``  -- DataFrame -> DataFrame building blocks (features, scoring,
  training, metrics, batch bookkeeping, feed preparation)
* ``plans``      -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  -- the online trainer and scorers on file streams
"""

__version__ = "0.1.0"
