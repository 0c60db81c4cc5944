"""Operations for preparing language-model training data.

Each module holds one operation on tables of documents (``doc_id``, ``text``)
or conversations, and a short function of (spark, sf_dir) that applies it to
the delivered tables with production parameters.
"""
