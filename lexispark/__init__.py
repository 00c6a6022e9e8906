"""lexispark: a PySpark engine for web text corpora and word embeddings.

The package builds a corpus from tables of fetched pages (link traversal,
keyword search, article extraction, slug-keyed deduplication), cleans and
tokenizes it, trains word vectors with Spark ML, answers whole tables of
synonym, relation and analogy queries as distributed jobs, and analyses
archived run telemetry in batch or as a stream.

Layout:

* ``functions``  column expressions (cleaning, tokens, slugs, status times)
* ``operators``  DataFrame-to-DataFrame operators
* ``sources``    readers and writers for tables, CSV files and corpora
* ``streaming``  Structured Streaming jobs over arriving files
* ``plans``      end-to-end jobs that take ``(spark, data_dir)``
"""

__version__ = "0.1.0"

try:
    # Functions that run on executors (Pandas UDFs, grouped-map scorers) are
    # pickled with their code, so executors need no installed copy of the package.
    from pyspark import cloudpickle as _cloudpickle
    import sys as _sys

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
