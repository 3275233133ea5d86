"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* rows with null or duplicate ids are processed like any other document;
* empty input produces an empty result with the usual schema;
* other input columns are not read, and are overwritten if an output column has the same name.

Nothing else in the library imports this package.
"""
