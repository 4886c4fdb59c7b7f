"""Preparation of language-model training text: filtering, de-duplication, packing.

Each module holds one operation with a general DataFrame interface and one
function of ``(spark, base_dir)`` that applies it to the tables
``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` under ``base_dir``:

* ``language_id``     string-kernel language identification
* ``main_text``       article text of web pages by tag-path ratios
* ``ordinal_quality`` graded text quality by ordinal regression
* ``packing``         packing of tokenised documents into fixed-length sequences
* ``url_rules``       allow and block rules for page addresses
* ``winnowing``       benchmark passages found by winnowed fingerprints
* ``licenses``        licence notices recognised by paragraph
* ``token_shards``    token files in a shuffled, resumable training order
* ``simhash_groups``  near-duplicate groups of SimHash fingerprints
* ``host_rules``      text rules with failure rates per host
* ``collocations``    phrases that hold together, counted by word indexes
* ``piece_tokens``    SentencePiece tokens and the text they decode to
* ``hard_negatives``  rows of another label that score nearly as high as a positive

``stored`` and ``token_ids`` are shared helpers.
"""
