"""Operators that turn a raw text corpus into training data for language models.

They read the columns ``doc_id``, ``text``, ``lang`` and ``source`` as needed and share these
conventions:

* Words are delimited by ASCII whitespace, and texts are never truncated.
* Ids are integers and may be duplicated or null. Rows with the same id and text are the same document.
* An operator that adds columns overwrites input columns with the same names and preserves the rest.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
