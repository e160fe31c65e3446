"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them.

A *documents* DataFrame has the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and empty input produces empty output;
* a null id is a valid id and sorts last;
* rows with the same id and text count as one document, and each row gets that document's result;
* rows with the same id but different text are distinct documents;
* extra columns are passed through, but are overwritten by output columns of the same name.
"""
