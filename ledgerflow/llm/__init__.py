"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
their own parameters and real outputs (texts, spans, token ids).  ``queries``
applies them to whole tables with production parameters.

Conventions shared by all operators:

* A document is a row with an integer id and a text.  Null texts count as
  empty; columns other than the named ones are ignored, whatever their names.
* Rows that repeat an id are allowed; each row gets its own result.
* Empty tables give empty results with the same columns.
"""
