"""Preparation of text corpora for training language models.

Operators over four tables, each a plain function of DataFrames:

* ``documents`` (doc_id, text, lang, source, n_chars)
* ``pages`` (page_id, url, html)
* ``benchmark`` (item_id, text)
* ``conversations`` (conv_id, turn, role, text)

``quality`` (rule ledger), ``near_duplicates`` (weighted MinHash),
``decontamination`` (edit-distance search for benchmark items),
``personal_data``, ``credentials``, ``url_rules``, ``mixing`` (source weights),
``language_model`` (n-gram scores), ``language_id``, ``main_text`` (HTML
extraction), ``sentence_pieces`` (subword ids), ``alignment`` (of two
tokenizers) and ``conversations`` (repair). ``jobs`` runs them over a folder of tables with production
parameters.
"""
